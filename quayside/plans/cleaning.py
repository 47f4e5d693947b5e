"""Jobs that clean the raw people and planets tables, end to end or one step at a time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import NumberFormat
from quayside.functions.text import PLACEHOLDERS, split_tags
from quayside.operators.cleaning import CleaningRules, nullify_placeholders
from quayside.operators.frames import union_all
from quayside.plans.people_and_planets import PEOPLE_RULES, PLANET_RULES
from quayside.sources.inputs import read_input
from quayside.storage.tables import TableStore

_FULL_PLANET_RULES = CleaningRules(
    numbers={
        "rotation_period": NumberFormat("bigint", remove=","),
        "orbital_period": NumberFormat("bigint", remove=","),
        "diameter": NumberFormat("bigint", remove=","),
        "population": NumberFormat("bigint", remove=","),
        "gravity": NumberFormat("double", remove="g"),
        "surface_water": NumberFormat("double", remove="%"),
    },
    placeholders=PLACEHOLDERS,
    exclude=("url", "edited"),
)


def clean_people(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    strict: bool = False,
    placeholders: Sequence[str] = PLACEHOLDERS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Write people with placeholders set to null and height, mass and birth year as numbers."""
    rules = replace(PEOPLE_RULES, placeholders=placeholders, exclude=exclude)
    clean_df = rules.apply(read_input(spark, data_dir, "raw_people"), strict=strict)
    return TableStore(spark, root).write("clean_people", clean_df)


def clean_planets(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    strict: bool = False,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Write planets with the rotation period parsed as an integer and other columns unchanged.

    There are no placeholders by default, so strict mode fails on ``unknown``.
    """
    rules = replace(PLANET_RULES, placeholders=placeholders)
    clean_df = rules.apply(read_input(spark, data_dir, "raw_planets"), strict=strict)
    return TableStore(spark, root).write("clean_planets", clean_df)


def clean_planets_full(
    spark: SparkSession, data_dir: str, *, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Write planets with all numeric columns parsed, and climate and terrain split into tags."""
    clean_df = _FULL_PLANET_RULES.apply(
        read_input(spark, data_dir, "raw_planets"), strict=strict
    )
    tag_cols = [split_tags(F.col(name)).alias(name) for name in ("climate", "terrain")]
    planets = clean_df.select(
        "url", "edited", "name", *_FULL_PLANET_RULES.numbers, *tag_cols
    )
    return TableStore(spark, root).write("clean_planets_full", planets)


def quarantine_unparsable(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Clean valid rows, quarantine the rest, and return the values that failed to parse."""
    rules_by_endpoint = {"people": PEOPLE_RULES, "planets": PLANET_RULES}
    tables = {}
    for name, rules in rules_by_endpoint.items():
        raw_df = read_input(spark, data_dir, f"raw_{name}")
        tables[f"clean_{name}"], tables["quarantine", name] = rules.split(raw_df)
    stored_tables = dict(
        zip(tables, TableStore(spark, root).write_all(tables), strict=True)
    )
    unparsable_values = union_all(
        rules.unreadable_values(
            stored_tables["quarantine", name], ["url", "edited"]
        ).select(F.lit(f"raw_{name}").alias("table_name"), "*")
        for name, rules in rules_by_endpoint.items()
    )
    return unparsable_values.groupBy(*unparsable_values.columns).agg(
        F.count("*").alias("n_rows")
    )


def clean_sentinels(
    spark: SparkSession,
    data_dir: str,
    *,
    placeholders: Sequence[str] = PLACEHOLDERS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the raw people with placeholders replaced by null and no other changes."""
    return nullify_placeholders(
        read_input(spark, data_dir, "raw_people"), placeholders, exclude
    )


def clean_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw height and its parsed integer value."""
    return _select_raw_and_parsed(read_input(spark, data_dir, "raw_people"), "height")


def clean_grouped_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw mass and its numeric value after stripping thousands separators."""
    return _select_raw_and_parsed(read_input(spark, data_dir, "raw_people"), "mass")


def clean_unit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw birth year and its value in whole years after stripping the era suffix."""
    return _select_raw_and_parsed(
        read_input(spark, data_dir, "raw_people"), "birth_year"
    )


def _select_raw_and_parsed(people: DataFrame, name: str) -> DataFrame:
    parsed = PEOPLE_RULES.numbers[name].parse(F.col(name))
    return people.select(
        "url", "edited", F.col(name).alias("raw_value"), parsed.alias(name)
    )
