"""Streaming jobs for people records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.frames import ensure_min_partitions
from quayside.operators.joins import join_skewed, filter_new_keys, filter_to_key_range
from quayside.plans.people_and_planets import (
    TRACKED_FIELDS,
    clean_people_attributes,
    get_latest_planet_names,
    residents,
)
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input
from quayside.sources.responses import (
    newest_records,
    parse_envelopes,
    build_string_fields_ddl,
)
from quayside.storage.journal import Journal, UpsertTable
from quayside.storage.scratch import materialize, resolve_storage_root
from quayside.streaming.runner import DEFAULT_BATCHES, read_input_stream, start


def newest_people(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table holding the latest cleaned record for each person."""
    schema = (
        "url string, name string, height int, mass double, birth_year int, homeworld string, "
        "edited string, response_id bigint"
    )
    return UpsertTable(
        spark, f"{root}/newest_people", schema, ["url"], ["edited", "response_id"]
    )


def faulty_responses(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of responses that failed or had records missing ``url`` or ``edited``."""
    schema = "response_id bigint, request_url string, outcome string, n_skipped int"
    return UpsertTable(spark, f"{root}/faulty_responses", schema, ["response_id"])


def homeworld_versions(spark: SparkSession, root: str) -> Journal:
    """Return the journal of deduplicated person versions, enriched with the homeworld name."""
    schema = (
        "person_url string, edited string, name string, homeworld string, mass double, "
        "homeworld_name string"
    )
    return Journal(spark, f"{root}/homeworld_versions", schema)


def start_people_upsert_stream(
    responses: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into ``newest_people`` and record errors in ``faulty_responses``."""
    spark = responses.sparkSession
    people_table = newest_people(spark, root)
    errors_table = faulty_responses(spark, root)
    record_type = f"struct<{build_string_fields_ddl(TRACKED_FIELDS)}>"
    skipped_records = F.filter(
        "records", lambda record: record.url.isNull() | record.edited.isNull()
    )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        parsed_df = (
            parse_envelopes(ensure_min_partitions(batch_df), record_type)
            .drop("body")
            .persist()
        )
        errors_df = parsed_df.withColumn(
            "n_skipped", F.array_size(skipped_records)
        ).where(~F.col("good") | (F.col("n_skipped") > 0))
        try:
            run_concurrently(
                spark,
                lambda: people_table.merge(
                    clean_people_attributes(newest_records(parsed_df)), batch_label
                ),
                lambda: errors_table.merge(errors_df, batch_label),
            )
        finally:
            parsed_df.unpersist()

    people_responses = responses.where(F.col("endpoint") == "people")
    return start(
        people_responses, upsert_batch, f"{root}/newest_people/checkpoint", every
    )


def start_homeworlds_stream(
    raw_people: DataFrame, raw_planets: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each new person version to ``homeworld_versions``, enriched with the planet name.

    Batches are deduplicated against the target table. Unlike a state store, this needs no
    watermark to bound memory use, and it lets Spark split the join on a skewed planet key.
    Planet names are snapshotted when the stream starts.
    """
    versions_table = homeworld_versions(raw_people.sparkSession, root)
    planet_names_df = materialize(get_latest_planet_names(raw_planets).drop("edited"))

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        existing_df = filter_to_key_range(versions_table.read(), batch_df, "edited")
        new_df = filter_new_keys(
            batch_df.distinct(), existing_df, ["person_url", "edited"]
        )
        versions_table.add_batch(
            join_skewed(new_df, planet_names_df, "homeworld"), batch_label
        )

    return start(
        residents(raw_people),
        append_batch,
        f"{root}/homeworld_versions/checkpoint",
        every,
    )


def stream_people_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    watch: bool = False,
) -> DataFrame:
    """Upsert the latest record for each person from the stream of logged API responses."""
    root = resolve_storage_root(spark, root)
    responses = read_input_stream(
        spark, data_dir, "api_responses", root, batches, watch
    )
    start_people_upsert_stream(responses, root).awaitTermination()
    return newest_people(spark, root).read()


def stream_homeworlds(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    watch: bool = False,
) -> DataFrame:
    """Clean and deduplicate streamed people records, and enrich them with the homeworld name."""
    root = resolve_storage_root(spark, root)
    people = read_input_stream(
        spark, data_dir, "raw_people", root, batches, watch, TRACKED_FIELDS
    )
    start_homeworlds_stream(
        people, read_input(spark, data_dir, "raw_planets"), root
    ).awaitTermination()
    return homeworld_versions(spark, root).read()
