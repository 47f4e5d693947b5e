"""Projections that clean raw string columns and convert their types. None requires a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import any_of, column
from quayside.functions.numbers import NumberFormat
from quayside.functions.text import PLACEHOLDERS, nullify_placeholder
from quayside.operators.frames import string_columns


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by exact name, in the given order."""
    _require_columns(df, names)
    return df.select(*map(column, names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving order. Unlike Spark, raise on unknown or duplicate names."""
    _require_columns(df, mapping)
    renamed = {old: mapping.get(old, old) for old in df.columns}
    if len(set(renamed.values())) < len(renamed):
        raise ValueError(
            f"Renaming would give two columns one name: {list(renamed.values())}"
        )
    return df.toDF(*renamed.values())


def replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns. Unlike Spark, raise on an unknown name instead of adding it."""
    _require_columns(df, replacements)
    return df.withColumns(dict(replacements))


def nullify_placeholders(
    df: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDERS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Replace placeholders with null in every string column not listed in ``exclude``."""
    if not placeholders:
        return df
    names = [name for name in string_columns(df) if name not in exclude]
    return df.withColumns(
        {name: nullify_placeholder(column(name), placeholders) for name in names}
    )


def parse_numbers(
    df: DataFrame, formats: Mapping[str, NumberFormat], *, strict: bool = True
) -> DataFrame:
    """Parse columns as numbers. Unparseable values fail the job if ``strict``, else become null.

    Float and double columns are truncated toward zero when parsed as integers.
    """

    def parse_column(name: str, number_format: NumberFormat) -> Column:
        text = column(name).cast("string")
        if dict(df.dtypes).get(name) in ("float", "double"):
            number_format = replace(number_format, truncate=True)
        number = number_format.parse(text)
        if not strict:
            return number
        message = F.concat(F.lit(f"Unreadable number in {name}: '"), text, F.lit("'"))
        return F.coalesce(number, F.when(text.isNotNull(), F.raise_error(message)))

    return replace_columns(
        df, {name: parse_column(name, fmt) for name, fmt in formats.items()}
    )


@dataclass(frozen=True)
class CleaningRules:
    """Rules for cleaning a raw DataFrame: nullify placeholders, then parse numbers."""

    numbers: Mapping[str, NumberFormat]
    placeholders: Sequence[str] = ()
    exclude: Sequence[str] = ()

    def apply(self, raw_df: DataFrame, *, strict: bool = True) -> DataFrame:
        """Return the cleaned DataFrame, preserving all rows and the column order."""
        nullified_df = nullify_placeholders(raw_df, self.placeholders, self.exclude)
        return parse_numbers(nullified_df, self.numbers, strict=strict)

    def split(self, raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into cleaned valid rows and unmodified rows that would fail in strict mode."""
        is_invalid = any_of(map(self._unreadable, self.numbers))
        return self.apply(raw_df.where(~is_invalid), strict=False), raw_df.where(
            is_invalid
        )

    def unreadable_values(self, raw_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return ``id_cols``, ``column_name`` and ``raw_value`` for values failing strict mode."""
        values = [
            F.when(self._unreadable(name), column(name)).alias(name)
            for name in self.numbers
        ]
        cells = raw_df.select(*id_cols, *values).unpivot(
            list(id_cols), None, "column_name", "raw_value"
        )
        return cells.where(F.col("raw_value").isNotNull())

    def _unreadable(self, name: str) -> Column:
        placeholders = () if name in self.exclude else self.placeholders
        text = nullify_placeholder(column(name).cast("string"), placeholders)
        return self.numbers[name].unreadable(text)


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"No columns {missing} among {df.columns}")
