"""Jobs that track changes to people and planets and apply them to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import is_distinct_from
from quayside.operators.changes import diff_snapshots, upsert, validity_periods
from quayside.operators.joins import join_skewed
from quayside.operators.ranking import get_latest_records
from quayside.plans.people_and_planets import (
    TRACKED_FIELDS,
    clean_people_attributes,
    get_latest_versions,
    get_latest_planet_names,
    residents,
)
from quayside.sources.inputs import read_input, read_raw_tables, read_responses
from quayside.sources.responses import (
    newest_records,
    get_endpoint_pages,
    build_string_fields_ddl,
)
from quayside.storage.journal import UpsertTable
from quayside.storage.scratch import resolve_storage_root
from quayside.storage.tables import TableStore

_COMPARED_PLANET_FIELDS = (
    "name",
    "rotation_period",
    "orbital_period",
    "diameter",
    "climate",
    "gravity",
    "terrain",
    "surface_water",
    "population",
)


def merge_fetched_people(store: TableStore, responses: DataFrame) -> DataFrame:
    """Upsert fetched people into ``current_people`` and return the table read back from storage."""
    pages = get_endpoint_pages(
        responses, "people", build_string_fields_ddl(TRACKED_FIELDS)
    )
    incoming = clean_people_attributes(newest_records(pages))
    stored = store.read("current_people").drop("action")
    return store.write("current_people", upsert(stored, incoming, "url", "edited"))


def upsert_people(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert newly fetched people into the cleaned people table, skipping stale records.

    The first run initializes the table from ``raw_people``.
    """
    store = TableStore(spark, root)
    if not store.exists("current_people"):
        people = read_input(spark, data_dir, "raw_people").select(*TRACKED_FIELDS)
        store.write(
            "current_people", clean_people_attributes(get_latest_versions(people))
        )
    return merge_fetched_people(store, read_responses(spark, data_dir))


def planet_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored and newly fetched planets, reporting added, removed and changed records."""
    record_schema = build_string_fields_ddl(["url", "edited", *_COMPARED_PLANET_FIELDS])
    stored = get_latest_versions(read_input(spark, data_dir, "raw_planets"))
    responses = read_responses(spark, data_dir)
    fetched = newest_records(get_endpoint_pages(responses, "planets", record_schema))
    return diff_snapshots(stored, fetched, "url", "edited", _COMPARED_PLANET_FIELDS)


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each person's name, homeworld and mass."""
    people = clean_people_attributes(read_input(spark, data_dir, "raw_people"))
    return validity_periods(people, "url", "edited", ["name", "homeworld", "mass"])


class IncrementalHomeworlds:
    """An incrementally updated table with one row per person, including their homeworld's name.

    ``change`` records the result of the last batch that wrote the row: ``added``, ``changed`` or
    ``same``. All rows in the initial load are marked ``same``.
    """

    _VALUES = ("name", "homeworld", "mass", "homeworld_name")

    def __init__(self, spark: SparkSession, root: str):
        self._people = UpsertTable(
            spark,
            f"{root}/current_homeworlds",
            "person_url string, edited string, name string, homeworld string, mass double, "
            "homeworld_name string, change string",
            keys=["person_url"],
        )
        self._planets = UpsertTable(
            spark,
            f"{root}/current_planet_names",
            "homeworld string, homeworld_name string, edited string",
            keys=["homeworld"],
            version=["edited"],
        )

    def apply(self, raw_people: DataFrame, raw_planets: DataFrame) -> None:
        """Upsert a batch of raw rows, ignoring stale and duplicate records.

        The people table is updated in a single commit. Planet names are committed afterwards, so
        a failure between the two commits can be recovered by reapplying the same batch.
        """
        people = residents(get_latest_versions(raw_people))
        planets = get_latest_planet_names(raw_planets)
        if self._people.exists():
            self._people.merge(self._changed_rows(people, planets))
        else:
            enriched_people = join_skewed(people, planets.drop("edited"), "homeworld")
            self._people.merge(enriched_people.withColumn("change", F.lit("same")))
        self._planets.merge(planets)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._people.read().drop("edited")

    def _changed_rows(self, people: DataFrame, planets: DataFrame) -> DataFrame:
        """Return the rows to upsert for new or updated people and residents of updated planets."""
        old, new = F.col("old"), F.col("new")
        affected_residents = join_skewed(
            self._people.read(), planets, "homeworld", "left_semi"
        )
        affected_people = (
            self._people.read(among=people).unionByName(affected_residents).distinct()
        )
        planet_names = get_latest_records(
            self._planets.read().unionByName(planets), ["homeworld"], ["edited"]
        )
        person = F.struct(*people.columns)
        version_pairs = affected_people.select(
            "person_url",
            person.alias("old"),
            F.struct(*self._VALUES).alias("old_values"),
        ).join(people.select("person_url", person.alias("new")), "person_url", "full")
        latest_version = F.when(
            old.isNull() | (new.edited > old.edited), new
        ).otherwise(old)
        change_type = (
            F.when(old.isNull(), "added")
            .when(
                is_distinct_from(F.struct(*self._VALUES), F.col("old_values")),
                "changed",
            )
            .otherwise("same")
        )
        latest_people = version_pairs.withColumn("newest", latest_version).select(
            "newest.*", "old", "old_values"
        )
        return (
            join_skewed(latest_people, planet_names.drop("edited"), "homeworld")
            .withColumn("change", change_type)
            .where((F.col("change") != "same") | (F.col("edited") > old.edited))
        )


def homeworlds_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    since: str = "2025-06",
) -> DataFrame:
    """Build homeworlds from the rows edited before ``since``, then apply the rest incrementally."""
    table = IncrementalHomeworlds(spark, resolve_storage_root(spark, root))
    people, planets = read_raw_tables(spark, data_dir).values()
    for batch_filter in (F.col("edited") < since, F.col("edited") >= since):
        table.apply(people.where(batch_filter), planets.where(batch_filter))
    return table.read()
