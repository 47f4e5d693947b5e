"""Validate any number of submissions against a data contract in a single pass.

Counts are pre-aggregated per submission before the shuffle, so one huge submission costs no more
than many small ones. A single DataFrame is treated as a batch of one; see ``Submissions.of_table``.
"""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import ContractError
from quayside.functions.columns import any_of, column, get_value_by_name
from quayside.functions.keys import get_unsafe_key_reason
from quayside.functions.text import fold
from quayside.operators.contracts import ACCEPTED_DTYPES, Contract, Field
from quayside.operators.joins import join_skewed
from quayside.operators.ordered import with_row_numbers
from quayside.operators.ranking import top_per_group
from quayside.storage.scratch import scratch_scope

RULES = ("present", "not_null", "type", "range", "length")

# Maps Spark types to the dtypes declared in submission metadata. Other types keep their names.
_DECLARED_DTYPES = {
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "float": "float32",
    "double": "float64",
    "boolean": "bool",
}


@dataclass(frozen=True)
class Submissions:
    """A batch of submissions and the contract to validate them against.

    ``notices`` has one metadata row per submission: ``submission_id``, ``filename``,
    ``submitter``, ``submitted_at`` and ``frame_columns``, its schema as ``(column_name, dtype)``.
    ``rows`` has ``submission_id``, ``row_no`` and the cell values as strings: contract fields in
    dedicated columns, and the rest as ``(column_name, cell)`` entries in ``other_cells``.
    """

    notices: DataFrame
    rows: DataFrame
    contract: Contract

    @classmethod
    def of_table(
        cls,
        df: DataFrame,
        contract: Contract,
        key: str = "table",
        submitter: str | None = None,
    ) -> "Submissions":
        """Wrap a typed DataFrame as one submission timestamped now. ``pinned`` adds row numbers."""

        def cast_to_string(name: str, dtype: str) -> Column:
            value = column(name)
            if dtype in ("float", "double"):
                value = F.when(~F.isnan(value), value)
            return value.cast("string")

        cells = {name: cast_to_string(name, dtype) for name, dtype in df.dtypes}
        contract_cols = [
            cells.pop(name).alias(name) for name in contract.names if name in cells
        ]
        dtypes = {
            name: F.lit(_DECLARED_DTYPES.get(dtype, dtype)) for name, dtype in df.dtypes
        }
        submission_id = F.lit(time.time_ns()).alias("submission_id")
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        metadata_df = df.sparkSession.range(1, numPartitions=1).select(
            submission_id,
            F.lit(key).cast("string").alias("filename"),
            F.lit(submitter).cast("string").alias("submitter"),
            F.lit(now).cast("timestamp_ntz").alias("submitted_at"),
            _to_column_entries(dtypes, "dtype").alias("frame_columns"),
        )
        rows_df = df.select(
            submission_id,
            *contract_cols,
            _to_column_entries(cells, "cell").alias("other_cells"),
        )
        return cls(metadata_df, rows_df, contract)

    def pinned(self) -> "Submissions":
        """Materialize and number one table's rows so that the rows validated are those stored."""
        return replace(self, rows=with_row_numbers(self.rows, "row_no"))

    @property
    def cell_columns(self) -> list[str]:
        """Names of the submitted columns that have dedicated columns in ``rows``."""
        reserved_cols = ("submission_id", "row_no", "other_cells")
        return [name for name in self.rows.columns if name not in reserved_cols]

    def cell(self, name: str) -> Column:
        """Return the named column's string value, falling back to ``other_cells``."""
        if name in self.cell_columns:
            return column(name)
        return get_value_by_name(
            F.col("other_cells.column_name"), F.col("other_cells.cell"), name
        )

    def rows_of(self, submissions_df: DataFrame) -> DataFrame:
        """Join the unparsed rows to ``submissions_df``, keeping only those submissions."""
        return join_skewed(self.rows, submissions_df, "submission_id", "inner")

    def typed_rows_of(self, submissions_df: DataFrame) -> DataFrame:
        """Return the columns of ``submissions_df``, ``row_no`` and the parsed contract columns."""
        typed_cols = [
            f.parse(self.cell(f.name)).alias(f.name) for f in self.contract.fields
        ]
        return self.rows_of(submissions_df).select(
            *submissions_df.columns, "row_no", *typed_cols
        )

    def verdicts(self, **extra_aggs: Column) -> DataFrame:
        """Return the metadata with ``n_rows``, ``accepted``, ``failed_rule`` and ``failed_column``.

        The last two identify the first failure: the key, then missing columns, then each column.
        ``extra_aggs`` are additional per-submission aggregates, computed in the same scan.
        """
        unsafe_key = get_unsafe_key_reason(F.col("filename")).isNotNull()
        first_failure = F.when(unsafe_key, _rule_label(None, "key"))
        for name, rule, failures in self._checks():
            first_failure = first_failure.when(failures > 0, _rule_label(name, rule))
        return (
            self._tallied(**extra_aggs)
            .withColumn("_failure", first_failure)
            .select(
                *self.notices.columns,
                "n_rows",
                F.isnull("_failure").alias("accepted"),
                F.col("_failure.rule").alias("failed_rule"),
                F.col("_failure.column_name").alias("failed_column"),
                *extra_aggs,
            )
        )

    def report(self, rules: Sequence[str] = RULES) -> DataFrame:
        """Return ``failures`` and ``passed`` for each submission, column and applicable rule."""
        results = [
            _rule_label(name, rule, failures.alias("failures"))
            for name, rule, failures in self._checks()
            if rule in rules
        ]
        return (
            self._tallied()
            .select("submission_id", _inline_non_null(results, "failures bigint"))
            .where(F.col("failures").isNotNull())
            .withColumn("passed", F.col("failures") == 0)
        )

    def failure_cases(self) -> DataFrame:
        """Return every cell that the report counts as a failure, with its row, rule and value."""
        violations, cases, applicable = [], [], []
        for field in self.contract.fields:
            cell = self.cell(field.name)
            for rule in field.cell_rules:
                violations.append(field.breaks(rule, cell))
                cases.append(
                    F.when(
                        violations[-1],
                        _rule_label(field.name, rule, cell.alias("cell")),
                    )
                )
                applicable.append(
                    F.when(_rule_applies(field, rule), _rule_label(field.name, rule))
                )
        candidates_df = self.rows.where(any_of(violations)).select(
            "submission_id", "row_no", _inline_non_null(cases, "cell string")
        )
        rules_df = self.notices.select("submission_id", _inline_non_null(applicable))
        return join_skewed(
            candidates_df,
            rules_df,
            ["submission_id", "column_name", "rule"],
            "left_semi",
        )

    def absent_columns(self, max_distance: int = 2) -> DataFrame:
        """Return each submission's missing required columns, with their likeliest misspellings.

        ``suggestion`` is the first extra column with the smallest edit ``distance``, ignoring
        case and padding, or null if none is within ``max_distance``.
        """
        declared = F.col("frame_columns.column_name")
        required = F.lit(self.contract.names)

        def score_candidate(name: Column, index: Column) -> Column:
            distance = F.levenshtein(fold(name), F.col("column_name"))
            return F.when(
                distance <= max_distance,
                F.struct(distance.alias("distance"), index, name.alias("suggestion")),
            )

        best_match = F.array_min(
            F.transform(F.array_except(declared, required), score_candidate)
        )
        return (
            self.notices.withColumn(
                "column_name", F.explode(F.array_except(required, declared))
            )
            .withColumn("best", best_match)
            .select("submission_id", "column_name", "best.suggestion", "best.distance")
        )

    def _tallied(self, **extra_aggs: Column) -> DataFrame:
        """Return the metadata with ``n_rows`` and the failure count for each cell rule."""
        counts = {"n_rows": F.count("*")}
        for index, field in enumerate(self.contract.fields):
            for rule in field.cell_rules:
                counts[f"_{rule}_{index}"] = F.count_if(
                    field.breaks(rule, self.cell(field.name))
                )
        aggregates = [
            aggregate.alias(name) for name, aggregate in (counts | extra_aggs).items()
        ]
        counts_df = self.rows.groupBy("submission_id").agg(*aggregates)
        return self.notices.join(counts_df, "submission_id", "left").fillna(
            0, list(counts)
        )

    def _checks(self) -> Iterator[tuple[str, str, Column]]:
        """Yield (column, rule, failure count) in check order; inapplicable rules count as null."""
        for field in self.contract.fields:
            yield field.name, "present", (~_is_declared(field)).cast("int")
        for index, field in enumerate(self.contract.fields):
            failures = {rule: F.col(f"_{rule}_{index}") for rule in field.cell_rules}
            failures["type"] = (~_has_type(field)).cast("int")
            for rule in RULES:
                if rule in failures:
                    yield field.name, rule, F.when(
                        _rule_applies(field, rule), failures[rule]
                    )


def validate(df: DataFrame, contract: Contract) -> None:
    """Raise a ``ContractError`` listing every violated rule if the DataFrame is invalid.

    A valid DataFrame requires only a single scan of the contract's columns.
    """
    required_df = df.select(
        *(column(name) for name in contract.names if name in df.columns)
    )
    submission = Submissions.of_table(required_df, contract)
    if not submission.verdicts().first().accepted:
        with scratch_scope():
            raise build_contract_error(submission.pinned())


def build_contract_error(submission: Submissions, n_examples: int = 3) -> ContractError:
    """Build the error for one invalid submission, with example cells for each violated rule."""
    report_df = submission.report().where(~F.col("passed"))
    cases_df = submission.failure_cases().drop("submission_id")
    examples_df = top_per_group(
        cases_df, ["column_name", "rule"], ["row_no"], n_examples, "place"
    )
    return ContractError(
        report_df.select("column_name", "rule", "failures").collect(),
        sorted(examples_df.drop("place").collect()),
    )


def declares_columns(contract: Contract) -> Column:
    """Check whether a submission declares every contract column with a compatible type."""
    return ~any_of(~_has_type(field) for field in contract.fields)


def _is_declared(field: Field) -> Column:
    return F.array_position("frame_columns.column_name", field.name) > 0


def _has_type(field: Field) -> Column:
    names = F.col("frame_columns.column_name")
    dtypes = F.col("frame_columns.dtype")
    declared_dtype = F.coalesce(get_value_by_name(names, dtypes, field.name), F.lit(""))
    return declared_dtype.isin(*ACCEPTED_DTYPES[field.dtype])


def _rule_applies(field: Field, rule: str) -> Column:
    """Check if a rule applies: the column must exist and, for value rules, have a valid type."""
    return _is_declared(field) if rule in ("not_null", "type") else _has_type(field)


def _rule_label(name: str | None, rule: str, *extra_fields: Column) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), *extra_fields
    )


def _inline_non_null(labels: list[Column], *extra_fields: str) -> Column:
    """Explode the non-null label structs into one row each."""
    fields = ", ".join(["column_name string", "rule string", *extra_fields])
    return F.inline(F.array_compact(F.array(*labels).cast(f"array<struct<{fields}>>")))


def _to_column_entries(values: dict[str, Column], value_field: str) -> Column:
    entries = F.array(
        *(F.struct(F.lit(k), v.alias(value_field)) for k, v in values.items())
    )
    return entries.cast(f"array<struct<column_name string, {value_field} string>>")
