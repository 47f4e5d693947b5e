"""Helpers for referencing and comparing columns and for looking up array values by name."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_value_by_name(names: Column, values: Column, name: Column | str) -> Column:
    """Return the element of ``values`` at the first index of ``name`` in ``names``, or null."""
    return F.get(values, (F.array_position(names, name) - 1).cast("int"))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))
