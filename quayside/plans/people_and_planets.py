"""Cleaning rules and deduplication helpers shared by the people and planet jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import NumberFormat
from quayside.functions.text import PLACEHOLDERS
from quayside.operators.cleaning import CleaningRules
from quayside.operators.ranking import get_latest_records

# Masses use commas as thousands separators, and birth years have the era suffix BBY.
PEOPLE_RULES = CleaningRules(
    numbers={
        "height": NumberFormat("int"),
        "mass": NumberFormat("double", remove=","),
        "birth_year": NumberFormat("int", remove="BBY", truncate=True),
    },
    placeholders=PLACEHOLDERS,
)
PLANET_RULES = CleaningRules(numbers={"rotation_period": NumberFormat("int")})

# Person fields that are updated as new records arrive.
TRACKED_FIELDS = ("url", "name", "height", "mass", "birth_year", "homeworld", "edited")


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Deduplicate by ``url``, keeping the most recently edited record."""
    # URLs share a common prefix, which slows Spark's sort, so use their hash as the leading key.
    return get_latest_records(records, [F.xxhash64("url"), "url"], ["edited"])


def clean_people_attributes(people: DataFrame) -> DataFrame:
    """Clean people in non-strict mode, leaving the key columns ``url`` and ``edited`` unchanged."""
    return replace(PEOPLE_RULES, exclude=("url", "edited")).apply(people, strict=False)


def residents(raw_people: DataFrame) -> DataFrame:
    """Return ``person_url``, ``edited`` and the cleaned ``name``, ``homeworld`` and ``mass``."""
    return clean_people_attributes(raw_people).select(
        F.col("url").alias("person_url"), "edited", "name", "homeworld", "mass"
    )


def get_latest_planet_names(raw_planets: DataFrame) -> DataFrame:
    """Return each planet URL as ``homeworld`` with its latest ``homeworld_name`` and ``edited``."""
    return get_latest_versions(raw_planets).select(
        F.col("url").alias("homeworld"), F.col("name").alias("homeworld_name"), "edited"
    )
