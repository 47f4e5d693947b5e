"""Exceptions raised by Quayside jobs."""

from collections.abc import Sequence

from pyspark.sql import Row


class QuaysideError(Exception):
    """Base class for expected errors whose message explains what to fix."""


class UnsafeKeyError(QuaysideError, ValueError):
    """Raised when a key or table name is not safe to use as a file name."""


class NotStoredError(QuaysideError, LookupError):
    """Raised when no data is stored under a key or table name."""


class MissingPagesError(QuaysideError):
    """Raised in strict mode when some pages have no successful response."""


class ContractError(QuaysideError, ValueError):
    """Raised when a table violates its data contract.

    ``failures`` has one row per violated rule, and ``examples`` a sample of the invalid cells.
    """

    def __init__(self, failures: Sequence[Row], examples: Sequence[Row]):
        self.failures = list(failures)
        self.examples = list(examples)
        lines = [self._describe(failure) for failure in self.failures]
        super().__init__("\n".join(["The table breaks its contract:", *lines]))

    def _describe(self, failure: Row) -> str:
        sample_cells = ", ".join(
            f"row {example.row_no}: {example.cell!r}"
            for example in self.examples
            if (example.column_name, example.rule)
            == (failure.column_name, failure.rule)
        )
        line = f"  column {failure.column_name!r} fails {failure.rule!r}"
        return (
            f"{line} in {failure.failures} row(s), such as {sample_cells}"
            if sample_cells
            else line
        )
