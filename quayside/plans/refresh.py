"""Pipelines that build the raw, clean and joined tables from API responses."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MissingPagesError
from quayside.plans.links import join_homeworlds
from quayside.plans.people_and_planets import PEOPLE_RULES, PLANET_RULES
from quayside.session import run_concurrently
from quayside.sources.inputs import PERSON_SCHEMA, PLANET_SCHEMA, read_responses
from quayside.sources.responses import get_endpoint_pages
from quayside.storage.scratch import materialize
from quayside.storage.tables import TableStore

logger = logging.getLogger(__name__)

_ENDPOINT_SCHEMAS = {"people": PERSON_SCHEMA, "planets": PLANET_SCHEMA}
_ENDPOINT_RULES = {"people": PEOPLE_RULES, "planets": PLANET_RULES}


def ingest_raw_table(
    store: TableStore, responses: DataFrame, endpoint: str, *, strict: bool
) -> DataFrame:
    """Overwrite ``raw_<endpoint>`` with the records from each page's latest valid response.

    Pages with no valid response are written to ``missing_pages/<endpoint>``. If there are any, a
    ``strict`` run raises ``MissingPagesError`` before modifying the raw table.
    """
    report_columns = ["request_url", "response_id", "http_status", "outcome"]
    pages = get_endpoint_pages(responses, endpoint, _ENDPOINT_SCHEMAS[endpoint])
    pages = materialize(pages.select(*report_columns, "good", "records"))
    report_table = ("missing_pages", endpoint)
    n_missing = store.write(
        report_table, pages.where(~F.col("good")).select(*report_columns)
    ).count()
    if n_missing:
        message = f"{n_missing} page(s) have no good response; see {store.location(report_table).path}"
        if strict:
            raise MissingPagesError(message)
        logger.warning(message)
    return store.write(f"raw_{endpoint}", pages.select(F.inline("records")))


def rebuild_clean_table(store: TableStore, endpoint: str, *, strict: bool) -> DataFrame:
    """Rebuild ``clean_<endpoint>`` from the stored raw table. This step can run independently."""
    clean_df = _ENDPOINT_RULES[endpoint].apply(
        store.read(f"raw_{endpoint}"), strict=strict
    )
    return store.write(f"clean_{endpoint}", clean_df)


def refresh_collection(
    store: TableStore, responses: DataFrame, endpoint: str, *, strict: bool
) -> DataFrame:
    """Ingest and clean the people or planets collection, and return the clean table."""
    if not store.finished(f"raw_{endpoint}"):
        ingest_raw_table(store, responses, endpoint, strict=strict)
    elif store.finished(f"clean_{endpoint}"):
        return store.read(f"clean_{endpoint}")
    return rebuild_clean_table(store, endpoint, strict=strict)


def refresh_all(
    responses: DataFrame,
    root: str | None,
    *,
    strict: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the two raw tables, the two clean tables and ``homeworlds`` from a response log.

    To resume an interrupted run, call again with its ``run_id``: completed raw and clean tables
    are reused.
    """
    run_id = run_id or uuid.uuid4().hex
    store = TableStore(responses.sparkSession, root, run_id)
    logger.info("Refreshing %s as run %s", store.root.path, run_id)
    refresh_steps = [
        partial(refresh_collection, store, responses, endpoint, strict=strict)
        for endpoint in ("people", "planets")
    ]
    return store.write(
        "homeworlds", join_homeworlds(*run_concurrently(store.spark, *refresh_steps))
    )


def refresh_homeworlds(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the response log and return people joined to their homeworlds."""
    return refresh_all(
        read_responses(spark, data_dir), root, strict=strict, run_id=run_id
    )


def refresh_planets(
    spark: SparkSession, data_dir: str, *, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest the fetched planets, then write a clean table with a numeric rotation period."""
    responses = read_responses(spark, data_dir)
    return refresh_collection(
        TableStore(spark, root), responses, "planets", strict=strict
    )


def ingest_people(
    spark: SparkSession, data_dir: str, *, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest the fetched people into a raw table, deduplicating to one valid response per page."""
    return ingest_raw_table(
        TableStore(spark, root),
        read_responses(spark, data_dir),
        "people",
        strict=strict,
    )
