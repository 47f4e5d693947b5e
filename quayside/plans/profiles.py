"""Jobs that profile the raw data, derive validation bounds and impute missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.cleaning import CleaningRules
from quayside.operators.frames import create_literal_table
from quayside.operators.imputation import PowerLaw
from quayside.operators.joins import join_skewed
from quayside.operators.profiling import (
    check_rules,
    count_placeholders,
    profile_text_columns,
)
from quayside.operators.quantiles import quantile, with_ranks
from quayside.operators.sketches import (
    distinct_sketches,
    estimate_distinct,
    estimate_percentiles,
    frequent_values,
)
from quayside.plans.people_and_planets import (
    PEOPLE_RULES,
    PLANET_RULES,
    clean_people_attributes,
    get_latest_versions,
)
from quayside.sources.inputs import read_input, read_raw_tables, read_responses
from quayside.sources.responses import (
    get_endpoint_pages,
    records_of,
    build_string_fields_ddl,
)
from quayside.storage.scratch import materialize
from quayside.storage.tables import TableStore


def placeholder_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null placeholders in each text column, flagging those the cleaning rules cover."""
    return count_placeholders(read_raw_tables(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column of the raw tables to inform parsing and validation rules."""
    return profile_text_columns(read_raw_tables(spark, data_dir))


def check_field_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables against the expectations in the ``field_rules`` table."""
    return check_rules(
        read_raw_tables(spark, data_dir), read_input(spark, data_dir, "field_rules")
    )


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Estimate distinct film and actor counts per month and overall from persisted sketches.

    Use ``estimate_distinct`` on ``monthly_sketches`` to get estimates for any other set of months.
    """
    month = F.format_string(
        "%04d-%02d", F.year("submitted_at"), F.month("submitted_at")
    )
    submissions = read_input(spark, data_dir, "submissions")
    submission_months = submissions.select("submission_id", month.alias("period"))
    # The sketches only need hashes, so hash the values before the join.
    hashes = {
        name: F.when(F.isnotnull(name), F.xxhash64(name))
        for name in ("name", "lead_actor")
    }
    hashed_rows = read_input(spark, data_dir, "submission_rows").withColumns(hashes)
    rows_with_period = join_skewed(
        hashed_rows, submission_months, "submission_id", "inner"
    )
    values = rows_with_period.unpivot("period", list(hashes), "column_name", "value")
    sketches = distinct_sketches(values, ["period"])
    monthly_sketches = TableStore(spark, root).write("monthly_sketches", sketches)
    period_sketches = monthly_sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    return estimate_distinct(period_sketches, ["period"])


def approx_number_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the cleaned numeric columns, as a basis for choosing bounds."""
    people = _extract_numeric_values(
        read_input(spark, data_dir, "raw_people"), PEOPLE_RULES
    )
    planets = _extract_numeric_values(
        read_input(spark, data_dir, "raw_planets"), PLANET_RULES
    )
    return estimate_percentiles(people.unionByName(planets), percentiles)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.01
) -> DataFrame:
    """Find hot join and grouping keys, which indicate data skew or a default fill value."""
    people = read_input(spark, data_dir, "raw_people")
    rows = read_input(spark, data_dir, "submission_rows")
    values = people.unpivot([], ["homeworld"], "column_name", "value").unionByName(
        rows.unpivot([], ["name", "lead_actor"], "column_name", "value")
    )
    return frequent_values(values, min_support)


def learn_field_bounds(
    spark: SparkSession, data_dir: str, *, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Derive outlier bounds from the stored people and count newly fetched values outside them.

    The bounds are ``Q1 - iqr_multiplier * IQR`` and ``Q3 + iqr_multiplier * IQR``, computed from
    exact quartiles.
    """
    numeric_cols = list(PEOPLE_RULES.numbers)
    baseline = _extract_numeric_values(
        read_input(spark, data_dir, "raw_people"), PEOPLE_RULES
    )
    # Add a null row per column so that columns with no values still appear in the result.
    baseline = baseline.unionByName(
        create_literal_table(spark, column_name=numeric_cols), allowMissingColumns=True
    )
    histogram = baseline.groupBy("column_name", "value").count()
    q1 = quantile("value", 0.25)
    q3 = quantile("value", 0.75)
    bounds = materialize(
        with_ranks(histogram, ["column_name"], "value", "count")
        .groupBy("column_name")
        .agg(
            F.round(q1 - iqr_multiplier * (q3 - q1), 6).alias("min_value"),
            F.round(q3 + iqr_multiplier * (q3 - q1), 6).alias("max_value"),
        )
    )
    fetched = records_of(
        get_endpoint_pages(
            read_responses(spark, data_dir),
            "people",
            build_string_fields_ddl(numeric_cols),
        )
    )
    value = F.col("value")
    # The bounds are safe to broadcast: there is one row per column regardless of data size.
    return (
        _extract_numeric_values(fetched, PEOPLE_RULES)
        .join(F.broadcast(bounds), "column_name")
        .unionByName(bounds, allowMissingColumns=True)
        .groupBy(*bounds.columns)
        .agg(
            F.count(value).alias("n_new"),
            F.count_if(value < F.col("min_value")).alias("n_below"),
            F.count_if(value > F.col("max_value")).alias("n_above"),
        )
    )


def impute_mass(
    spark: SparkSession, data_dir: str, *, train_before: str = "2025-06"
) -> DataFrame:
    """Predict mass from height and species for people with no valid mass and for newer records.

    Newer records are held out of training, so their actual masses can be used for evaluation.
    """
    mass = F.col("mass")
    people = materialize(
        clean_people_attributes(
            get_latest_versions(read_input(spark, data_dir, "raw_people"))
        ).select(
            "url",
            F.get(F.array_compact("species"), 0).alias("group"),
            F.col("height").alias("size"),
            F.when(mass > 0, mass).alias("target"),
            ((mass > 0) & (F.col("edited") < train_before))
            .eqNullSafe(True)
            .alias("trains"),
        )
    )
    model = PowerLaw.fit(people.where("trains"))
    predictions = model.predict(people.where(~F.col("trains")), "predicted_mass")
    return predictions.select("url", F.col("target").alias("mass"), "predicted_mass")


def _extract_numeric_values(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the cleaning rules and unpivot the numeric columns to ``column_name`` and ``value``."""
    cleaned_df = rules.apply(raw_df, strict=False)
    numeric_df = cleaned_df.select(
        *(F.col(name).cast("double") for name in rules.numbers)
    )
    return numeric_df.unpivot([], None, "column_name", "value")
