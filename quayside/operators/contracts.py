"""Data contracts: a table's required columns, with their types and constraints."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.numbers import to_double, to_integer

# The declared column types accepted for each field type. No type coercion is applied.
ACCEPTED_DTYPES = {
    "string": ("string",),
    "bigint": ("int8", "int16", "int32", "int64"),
    "double": ("float32", "float64"),
    "boolean": ("bool",),
}
_RESERVED_COLUMNS = (
    "submission_id",
    "submitted_at",
    "partition_key",
    "filename",
    "row_no",
    "other_cells",
)


@dataclass(frozen=True)
class Field:
    """A required column and its constraints.

    ``ge`` and ``le`` bound numeric values. ``min_length`` and ``max_length`` bound a string's
    character count after trimming spaces. All bounds are inclusive.
    """

    name: str
    dtype: str = "string"
    nullable: bool = False
    ge: float | None = None
    le: float | None = None
    min_length: int | None = None
    max_length: int | None = None

    def __post_init__(self) -> None:
        if self.dtype not in ACCEPTED_DTYPES:
            raise ValueError(
                f"{self.name}: dtype must be one of {list(ACCEPTED_DTYPES)}"
            )
        if not self.is_number and (self.ge, self.le) != (None, None):
            raise ValueError(f"{self.name}: only numbers have ge and le")
        if self.dtype != "string" and self._bounds_length:
            raise ValueError(f"{self.name}: only text has min_length and max_length")

    @property
    def is_number(self) -> bool:
        """Whether the field is numeric."""
        return self.dtype in ("bigint", "double")

    @property
    def _bounds_length(self) -> bool:
        return (self.min_length, self.max_length) != (None, None)

    @property
    def cell_rules(self) -> list[str]:
        """The cell-level validation rules that apply to this field."""
        rule_flags = {
            "not_null": not self.nullable,
            "range": self.dtype != "string",
            "length": self._bounds_length,
        }
        return [rule for rule, enabled in rule_flags.items() if enabled]

    def parse(self, cell: Column) -> Column:
        """Parse a string cell as the field's type, returning null if it is invalid."""
        if self.dtype == "bigint":
            return to_integer(cell, padded=False)
        return to_double(cell) if self.dtype == "double" else cell.try_cast(self.dtype)

    def breaks(self, rule: str, cell: Column) -> Column:
        """Return whether a string cell violates ``rule``, one of the ``cell_rules``. Never null."""
        if rule == "not_null":
            return cell.isNull()
        if rule == "range":
            return cell.isNotNull() & ~_is_in_range(self.parse(cell), self.ge, self.le)
        return cell.isNotNull() & ~_is_in_range(
            F.length(F.trim(cell)), self.min_length, self.max_length
        )


@dataclass(frozen=True)
class Contract:
    """The fields that a table must have. Extra columns are allowed, and order is ignored."""

    fields: Sequence[Field]

    def __post_init__(self) -> None:
        if not self.fields or len(set(self.names)) < len(self.names):
            raise ValueError(
                f"A contract needs fields with different names, not {self.names}"
            )
        if reserved := [
            name
            for name in self.names
            if name.lower() in _RESERVED_COLUMNS or name[:1] == "_"
        ]:
            raise ValueError(
                f"The names {reserved} are needed for the bookkeeping of submissions"
            )

    @classmethod
    def from_json(cls, text: str) -> "Contract":
        """Parse a list of fields, such as ``[{"name": "rating", "dtype": "bigint", "ge": 1}]``."""
        return cls(tuple(Field(**field) for field in json.loads(text)))

    @property
    def names(self) -> list[str]:
        """The names of the required columns."""
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.names.index(name)]

    @property
    def schema(self) -> str:
        """The schema of the required columns as a DDL string."""
        return ", ".join(
            f"`{f.name.replace('`', '``')}` {f.dtype}" for f in self.fields
        )


def _is_in_range(value: Column, low: float | None, high: float | None) -> Column:
    if low is None and high is None:
        return value.isNotNull()
    if low is None or high is None:
        return F.coalesce(value <= high if low is None else value >= low, F.lit(False))
    return F.coalesce(value.between(low, high), F.lit(False))
