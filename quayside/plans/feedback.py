"""Jobs that report validation failures to submitters and help them fix their submissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import any_of
from quayside.functions.keys import get_unsafe_key_reason
from quayside.functions.numbers import to_whole_number
from quayside.functions.text import fold
from quayside.operators.column_roles import RoleModel
from quayside.operators.contracts import Contract, Field
from quayside.operators.frames import with_column_evaluated_once
from quayside.operators.joins import join_skewed
from quayside.operators.publication import current_versions
from quayside.operators.validation import declares_columns
from quayside.plans.films import FILM_KEY, FILM_CONTRACT, read_submissions
from quayside.sources.inputs import read_input
from quayside.storage.keyed import PARTITION_KEY
from quayside.storage.scratch import materialize
from quayside.storage.tables import TableStore

STRICTER_CONTRACT = Contract(
    (
        Field("name", min_length=1, max_length=200),
        Field("lead_actor", min_length=1, max_length=200),
        Field("rating", "bigint", ge=1, le=10),
    )
)
# Number of bit flags that fit in a bigint, excluding the sign bit.
_N_FLAGS = 63


def check_report(
    spark: SparkSession, data_dir: str, *, contract: Contract = FILM_CONTRACT
) -> DataFrame:
    """Report the result of every rule for each submission, not just the first failure."""
    return read_submissions(spark, data_dir, contract).report()


def check_types(
    spark: SparkSession, data_dir: str, *, contract: Contract = FILM_CONTRACT
) -> DataFrame:
    """Validate each submission's declared column types without scanning its rows."""
    return read_submissions(spark, data_dir, contract).report(["type"])


def check_not_null(
    spark: SparkSession, data_dir: str, *, contract: Contract = FILM_CONTRACT
) -> DataFrame:
    """Count the nulls in each submission's required columns."""
    return read_submissions(spark, data_dir, contract).report(["not_null"])


def check_range(
    spark: SparkSession, data_dir: str, *, contract: Contract = FILM_CONTRACT
) -> DataFrame:
    """Count the out-of-range ratings in each submission."""
    return read_submissions(spark, data_dir, contract).report(["range"])


def check_failure_cases(
    spark: SparkSession, data_dir: str, *, contract: Contract = FILM_CONTRACT
) -> DataFrame:
    """Return every cell that violates the contract, with its row number and raw value."""
    return read_submissions(spark, data_dir, contract).failure_cases()


def check_columns(
    spark: SparkSession, data_dir: str, *, contract: Contract = FILM_CONTRACT
) -> DataFrame:
    """Report each submission's missing required columns and suggest the closest match."""
    return read_submissions(spark, data_dir, contract).absent_columns()


def check_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the submitted file names for unsafe keys and for keys that differ only in case."""
    filenames = (
        read_input(spark, data_dir, "submissions")
        .groupBy(F.coalesce("filename", F.lit("")).alias("filename"))
        .agg(F.count("*").alias("n_submissions"))
        .withColumn("lowered", F.lower("filename"))
    )
    collision_status = F.when(F.col("count") > 1, "case_clash").otherwise("ok")
    return join_skewed(
        filenames, filenames.groupBy("lowered").count(), "lowered"
    ).select(
        "filename",
        F.coalesce(get_unsafe_key_reason(F.col("filename")), collision_status).alias(
            "verdict"
        ),
        "n_submissions",
    )


def check_repeated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate films within each submission and count their distinct ratings.

    A distinct count would shuffle every row twice, and collecting ratings into a set can exhaust
    a task's memory. Instead, frequent ratings are counted with a bitmask, and only the rare ones
    are pre-aggregated by value.
    """
    group_keys = ["submission_id", *FILM_KEY]
    flag = F.col("flag")
    submission_rows = read_input(spark, data_dir, "submission_rows")
    normalized_df = (
        submission_rows.dropna(subset=FILM_KEY)
        .withColumns({name: fold(name) for name in FILM_KEY})
        .withColumn("flag", _rating_bit_flag(submission_rows))
    )
    frequent_df = normalized_df.where(flag.isNotNull()).withColumn("n_rows", F.lit(1))
    rare_df = (
        normalized_df.where(flag.isNull())
        .groupBy(*group_keys, F.col("rating").alias("rare_rating"))
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("row_no"))
    )
    return (
        frequent_df.unionByName(rare_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("row_no").alias("first_row_no"),
            (F.zeroifnull(F.bit_count(F.bit_or(flag))) + F.count("rare_rating")).alias(
                "n_ratings"
            ),
        )
        .where(F.col("n_rows") > 1)
    )


def _rating_bit_flag(df: DataFrame) -> Column:
    """Map the most frequent ratings to distinct bit flags, null to 0, and the rest to null."""
    rating = F.col("rating")
    counts = df.where(rating.isNotNull()).groupBy(rating).count()
    top_ratings = counts.orderBy(F.desc("count"), rating).take(_N_FLAGS)
    flags = {row.rating: 2**bit_index for bit_index, row in enumerate(top_ratings)}
    flag_map = F.map_from_arrays(F.lit(list(flags)), F.lit(list(flags.values())))
    return F.when(rating.isNull(), 0).otherwise(
        flag_map.cast("map<string, bigint>")[rating]
    )


def salvage_rejected_rows(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Split rejected submissions into valid rows to resubmit and invalid rows to quarantine."""
    submissions = read_submissions(spark, data_dir)
    rejected_ids = materialize(
        submissions.verdicts().where(~F.col("accepted")).select("submission_id")
    )
    rating = F.col("rating")
    rating_field = FILM_CONTRACT.field("rating")
    row_status = (
        F.when(F.isnull("name"), "no_name")
        .when(F.isnull("lead_actor"), "no_lead_actor")
        .when(F.isnull("rating_cell"), "no_rating")
        .when(rating.isNull(), "not_whole")
        .when(~rating.between(rating_field.ge, rating_field.le), "out_of_range")
        .otherwise("usable")
    )
    rows = submissions.rows_of(rejected_ids).withColumnRenamed("rating", "rating_cell")
    rows = with_column_evaluated_once(
        rows, "rating", to_whole_number(F.col("rating_cell"))
    )
    rows = rows.withColumn("verdict", row_status)
    is_valid = F.col("verdict") == "usable"
    valid_df, quarantined_df = TableStore(spark, root).write_all(
        {
            "salvaged_rows": rows.where(is_valid),
            ("quarantine", "rows"): rows.where(~is_valid),
        }
    )
    return valid_df.unionByName(quarantined_df).select(
        "submission_id", "row_no", *FILM_KEY, "rating", "verdict"
    )


def contract_change_impact(
    spark: SparkSession, data_dir: str, *, proposed: Contract = STRICTER_CONTRACT
) -> DataFrame:
    """Validate published data against a proposed contract to find the partitions it would reject.

    A submission is rejected if it has failing rows, a missing column or a column type mismatch.
    """
    submissions = read_submissions(spark, data_dir)

    def has_violation(numeric: bool) -> Column:
        fields = [field for field in proposed.fields if field.is_number == numeric]
        return any_of(
            f.breaks(r, submissions.cell(f.name)) for f in fields for r in f.cell_rules
        )

    has_invalid_number = has_violation(numeric=True)
    has_invalid_text = has_violation(numeric=False)
    failure_counts = {
        "n_bad_rating": F.count_if(has_invalid_number),
        "n_bad_text": F.count_if(has_invalid_text),
        "n_failing": F.count_if(has_invalid_number | has_invalid_text),
    }
    return (
        current_versions(submissions.verdicts(**failure_counts))
        .fillna(0, list(failure_counts))
        .withColumn(
            "still_accepted", declares_columns(proposed) & (F.col("n_failing") == 0)
        )
        .select(PARTITION_KEY, "n_rows", *failure_counts, "still_accepted")
    )


def map_renamed_columns(
    spark: SparkSession, data_dir: str, *, train_before: str = "2025-04-01"
) -> DataFrame:
    """Predict from its values which contract field each column of a newer submission maps to.

    The model is trained on submissions before ``train_before`` that have all required columns.
    """
    submissions = read_submissions(spark, data_dir)
    required_cols = FILM_CONTRACT.names
    col_name = F.col("column_name")
    metadata_df = submissions.notices.withColumn(
        "listed", F.col("frame_columns.column_name")
    )
    required_cells = [
        F.struct(F.lit(n).alias("column_name"), F.col(n).alias("cell"))
        for n in required_cols
    ]
    exploded_cells = F.posexplode(
        F.concat(F.array(*required_cells), F.coalesce("other_cells", F.array()))
    )
    is_expected_position = (F.col("pos") < len(required_cells)) == col_name.isin(
        required_cols
    )

    def select_cells(condition: Column) -> DataFrame:
        return (
            submissions.rows_of(metadata_df.where(condition))
            .select("submission_id", "listed", exploded_cells)
            .select("*", "col.*")
            .where(is_expected_position & F.array_contains("listed", col_name))
        )

    is_before_cutoff = F.col("submitted_at") < train_before
    has_required_cols = (
        F.array_size(F.array_except(F.lit(required_cols), "listed")) == 0
    )
    role = F.when(col_name.isin(required_cols), col_name).otherwise("other")
    training_df = select_cells(is_before_cutoff & has_required_cols).withColumn(
        "role", role
    )
    model = RoleModel.fit(training_df, ["other", *required_cols])
    return model.predict(
        select_cells(~is_before_cutoff), ["submission_id", "column_name"]
    )
