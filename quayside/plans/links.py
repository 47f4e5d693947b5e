"""Jobs that resolve, validate and repair links between people, planets and other resources."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import is_distinct_from
from quayside.functions.text import normalise_url, nullify_placeholder
from quayside.operators.cleaning import select_columns
from quayside.operators.frames import union_all
from quayside.operators.joins import join_skewed, never_broadcast
from quayside.operators.lookups import lookup
from quayside.operators.quantiles import median, with_ranks
from quayside.operators.ranking import get_latest_records, top_per_group
from quayside.plans.people_and_planets import (
    PEOPLE_RULES,
    PLANET_RULES,
    get_latest_versions,
    residents,
)
from quayside.sources.inputs import read_input
from quayside.storage.scratch import materialize
from quayside.storage.tables import TableStore

_DEFAULT_PEOPLE_COLUMNS = ("name", "homeworld", "mass")
_DEFAULT_PLANET_ALIASES = MappingProxyType({"name": "homeworld_name", "url": "url"})
_LINK_NAME_COLUMNS = {
    "films": "film_names",
    "species": "species_names",
    "vehicles": "vehicle_names",
    "starships": "starship_names",
}


def join_homeworlds(
    people: DataFrame,
    planets: DataFrame,
    left_on: str = "homeworld",
    right_on: str = "url",
    keep: Sequence[str] = _DEFAULT_PEOPLE_COLUMNS,
    bring: Mapping[str, str] = _DEFAULT_PLANET_ALIASES,
) -> DataFrame:
    """Left-join people to their home planets.

    ``keep`` lists the people columns to select. ``bring`` maps planet columns to output aliases.
    """
    projected = select_columns(people, list(dict.fromkeys([*keep, left_on])))
    joined = lookup(projected, planets, left_on, right_on, bring, salt=True)
    return select_columns(joined, [*keep, *bring.values()])


def homeworlds(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    left_on: str = "homeworld",
    right_on: str = "url",
    keep: Sequence[str] = _DEFAULT_PEOPLE_COLUMNS,
    bring: Mapping[str, str] = _DEFAULT_PLANET_ALIASES,
) -> DataFrame:
    """Clean and join the raw people and planets, and write the ``homeworlds`` table."""
    people = PEOPLE_RULES.apply(read_input(spark, data_dir, "raw_people"), strict=False)
    planets = PLANET_RULES.apply(
        read_input(spark, data_dir, "raw_planets"), strict=False
    )
    joined = join_homeworlds(people, planets, left_on, right_on, keep, bring)
    return TableStore(spark, root).write("homeworlds", joined)


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join raw people to raw planets without cleaning, keeping both join keys."""
    people = read_input(spark, data_dir, "raw_people").select("name", "homeworld")
    planets = read_input(spark, data_dir, "raw_planets")
    return lookup(
        people, planets, "homeworld", "url", _DEFAULT_PLANET_ALIASES, salt=True
    )


def homeworld_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per homeworld join key, flagging unmatched keys and join fan-out."""
    homeworld = F.col("homeworld")
    n_planet_rows = F.col("n_planet_rows")
    people_counts = (
        read_input(spark, data_dir, "raw_people")
        .groupBy(nullify_placeholder(homeworld).alias("homeworld"))
        .agg(F.count("*").alias("n_people_rows"))
    )
    planet_counts = (
        read_input(spark, data_dir, "raw_planets")
        .groupBy(F.col("url").alias("homeworld"))
        .agg(F.count("*").alias("n_planet_rows"))
    )
    status = (
        F.when(homeworld.isNull(), "missing")
        .when(n_planet_rows.isNull(), "unmatched")
        .when(n_planet_rows == 1, "matched")
        .otherwise("multiplied")
    )
    return people_counts.join(planet_counts, "homeworld", "left").select(
        F.coalesce(homeworld, F.lit("")).alias("homeworld"),
        status.alias("status"),
        "n_people_rows",
        F.zeroifnull(n_planet_rows).alias("n_planet_rows"),
        (F.col("n_people_rows") * F.coalesce(n_planet_rows, F.lit(1))).alias(
            "n_output_rows"
        ),
    )


def repair_homeworld_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each person to at most one planet by exact URL, falling back to the normalised URL.

    Normalisation ignores case, scheme, surrounding whitespace and trailing slashes.
    """
    homeworld = F.col("homeworld")
    exact_match = F.col("exact")
    fallback_match = F.col("near")
    people = get_latest_versions(read_input(spark, data_dir, "raw_people")).select(
        F.col("url").alias("person_url"),
        nullify_placeholder(homeworld).alias("homeworld"),
    )
    planets = get_latest_versions(read_input(spark, data_dir, "raw_planets")).select(
        "url",
        normalise_url(F.col("url")).alias("address"),
        F.struct("url", "name").alias("planet"),
    )
    deduplicated_planets = top_per_group(planets, ["address"], ["url"], 1, "place")
    people = lookup(people, planets, "homeworld", "url", {"planet": "exact"})
    people = people.withColumn("address", normalise_url(homeworld))
    people = lookup(
        people, deduplicated_planets, "address", "address", {"planet": "near"}
    )
    status = (
        F.when(homeworld.isNull(), "missing")
        .when(exact_match.isNotNull(), "exact")
        .when(fallback_match.isNotNull(), "repaired")
        .otherwise("unmatched")
    )
    return people.select(
        "person_url",
        status.alias("link_status"),
        F.coalesce(exact_match, fallback_match)["url"].alias("planet_url"),
        F.coalesce(exact_match, fallback_match)["name"].alias("homeworld_name"),
    )


def planet_resident_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planet's resident count, mean and median mass, and heaviest resident."""
    mass, frequency = F.col("mass"), F.col("n")
    histogram = (
        residents(get_latest_versions(read_input(spark, data_dir, "raw_people")))
        .dropna(subset="homeworld")
        .groupBy(F.col("homeworld").alias("url"), "mass")
        .agg(F.count("*").alias("n"), F.min("person_url").alias("person_url"))
    )
    stats = (
        with_ranks(histogram, ["url"], "mass", "n")
        .groupBy("url")
        .agg(
            F.sum(frequency).alias("n_people"),
            F.max("n_values").alias("n_with_mass"),
            F.try_divide(F.sum(mass * frequency), F.max("n_values")).alias("mean_mass"),
            median("mass").alias("median_mass"),
            F.max_by("person_url", mass).alias("heaviest_url"),
        )
    )
    planets = get_latest_versions(read_input(spark, data_dir, "raw_planets")).select(
        "url", "name"
    )
    return planets.join(stats, "url", "left").fillna(0, ["n_people", "n_with_mass"])


def residents_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between planets' ``residents`` and people's ``homeworld`` links."""
    planets = read_input(spark, data_dir, "raw_planets")
    people = get_latest_versions(read_input(spark, data_dir, "raw_people"))
    # Both directions reuse the people and the lookup result. Materialize them to avoid reshuffling.
    people = materialize(people.select("url", "homeworld")).withColumn(
        "known", F.lit(True)
    )
    resident_links = get_latest_versions(planets).select(
        F.col("url").alias("planet_url"),
        F.explode(F.array_distinct(F.array_compact("residents"))).alias("person_url"),
    )
    aliases = {"known": "known", "homeworld": "homeworld"}
    joined = materialize(
        lookup(resident_links, never_broadcast(people), "person_url", "url", aliases)
    )
    only_in_planets = (
        joined.where(is_distinct_from(F.col("homeworld"), F.col("planet_url")))
        .withColumn(
            "finding",
            F.when(F.isnull("known"), "unknown_person").otherwise("not_claimed"),
        )
        .select("planet_url", "person_url", "finding", "homeworld")
    )
    homeworld_links = people.select(
        F.col("homeworld").alias("planet_url"), F.col("url").alias("person_url")
    )
    matched = joined.where(F.col("homeworld") == F.col("planet_url")).select(
        "person_url"
    )
    unmatched = join_skewed(
        homeworld_links, never_broadcast(matched), "person_url", "left_anti"
    )
    planet_urls = never_broadcast(
        planets.select(F.col("url").alias("planet_url")).distinct()
    )
    only_in_people = join_skewed(
        unmatched, planet_urls, "planet_url", "left_semi"
    ).withColumns({"finding": F.lit("not_listed"), "homeworld": F.col("planet_url")})
    return only_in_planets.unionByName(only_in_people)


def resolve_people_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person's film, species, vehicle and starship links to resource names."""
    resources = (
        read_input(spark, data_dir, "linked_resources").select("url", "name").distinct()
    )
    # Concatenate the four arrays for a single lookup, then slice the result by their sizes.
    all_links = F.concat(
        *(F.coalesce(link_col, F.array()) for link_col in _LINK_NAME_COLUMNS)
    )
    links = get_latest_records(
        read_input(spark, data_dir, "raw_people"), ["url"], ["edited"]
    ).select(
        "url",
        *(F.array_size(link_col).alias(link_col) for link_col in _LINK_NAME_COLUMNS),
        F.posexplode_outer(all_links).alias("place", "link"),
    )
    resolved = (
        lookup(links, resources, "link", "url", {"name": "name"})
        .groupBy("url", *_LINK_NAME_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "name")))["name"].alias(
                "names"
            )
        )
    )
    name_arrays, start = [], F.lit(1)
    for size_col, output_col in _LINK_NAME_COLUMNS.items():
        name_arrays.append(F.slice("names", start, F.col(size_col)).alias(output_col))
        start += F.zeroifnull(size_col)
    return resolved.select("url", *name_arrays)


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the link targets that have not been ingested, as a backlog for the next fetch."""

    def find_dangling_links(
        table_name: str, link_cols: Mapping[str, Column], target_table: str
    ) -> DataFrame:
        links_by_column = F.map_from_arrays(
            F.lit(list(link_cols)), F.array(*link_cols.values())
        )
        links = (
            read_input(spark, data_dir, table_name)
            .select("url", F.explode(links_by_column).alias("column_name", "links"))
            .select("url", "column_name", F.explode("links").alias("target"))
            .where(nullify_placeholder(F.col("target")).isNotNull())
            .withColumn("table_name", F.lit(table_name))
        )
        target_urls = read_input(spark, data_dir, target_table).select(
            F.col("url").alias("target")
        )
        return join_skewed(links, target_urls.distinct(), "target", "left_anti")

    dangling_dfs = [
        find_dangling_links(
            "raw_people", {"homeworld": F.array("homeworld")}, "raw_planets"
        ),
        find_dangling_links(
            "raw_people",
            {name: F.col(name) for name in _LINK_NAME_COLUMNS},
            "linked_resources",
        ),
        find_dangling_links(
            "raw_planets", {"residents": F.col("residents")}, "raw_people"
        ),
        find_dangling_links(
            "raw_planets", {"films": F.col("films")}, "linked_resources"
        ),
    ]
    return (
        union_all(dangling_dfs)
        .groupBy("table_name", "column_name", "target")
        .agg(
            F.count_distinct("url").alias("n_referrers"),
            F.min("url").alias("first_referrer"),
        )
    )
