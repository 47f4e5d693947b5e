"""Parse numbers from string columns.

Each parser validates the format before casting. Spark's casts alone would accept ``7d``, ``NaN``
or tab padding, and their result for ``12.5`` depends on the session's ANSI mode.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def to_integer(text: Column, dtype: str = "bigint", *, padded: bool = True) -> Column:
    """Parse an optionally signed integer; return null if it is malformed or overflows ``dtype``."""
    spaces = " *+" if padded else ""
    return F.when(text.rlike(rf"\A{spaces}{_INTEGER}{spaces}\z"), text.try_cast(dtype))


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent; return null if invalid."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A *+{_DECIMAL} *+\z") & (F.abs(number) < float("inf")), number
    )


def to_whole_number(text: Column) -> Column:
    """Parse an integer, allowing a zero fractional part as in ``7.0``; return null if invalid."""
    is_whole = text.rlike(rf"\A *+{_INTEGER}(?:\.0*+)? *+\z")
    return F.when(is_whole, F.substring_index(text, ".", 1).try_cast("bigint"))


@dataclass(frozen=True)
class NumberFormat:
    """The number format of a string column.

    ``remove`` is a literal substring to remove wherever it occurs, such as a thousands separator
    or a unit. With ``truncate``, integer columns accept fractions and truncate them toward zero.
    """

    dtype: str
    remove: str = ""
    truncate: bool = False

    def __post_init__(self) -> None:
        if self.dtype not in ("int", "bigint", "double"):
            raise ValueError(f"dtype must be int, bigint or double, not {self.dtype!r}")

    def parse(self, text: Column) -> Column:
        """Parse the text as a number; return null if invalid."""
        if self.remove:
            text = F.replace(text, F.lit(self.remove))
        if self.dtype == "double" or self.truncate:
            return to_double(text).try_cast(self.dtype)
        return to_integer(text, self.dtype)

    def unreadable(self, text: Column) -> Column:
        """Check whether the text is non-null but fails to parse."""
        return text.isNotNull() & self.parse(text).isNull()
