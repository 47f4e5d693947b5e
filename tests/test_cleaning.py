"""Tests for null placeholders, numeric string parsing and the table cleaning jobs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside.functions.numbers import NumberFormat, to_whole_number
from quayside.functions.text import split_tags
from quayside.operators.cleaning import (
    nullify_placeholders,
    parse_numbers,
    rename_columns,
    replace_columns,
    select_columns,
)
from quayside.plans.cleaning import clean_people, clean_planets, quarantine_unparsable
from quayside.plans.people_and_planets import PEOPLE_RULES
from quayside.sources.inputs import read_input
from quayside.storage.tables import TableStore
from tests.comparison import assert_rows


def parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("name", "readable", "unreadable"),
    [
        (
            "height",
            {"12": 12, " 12 ": 12, "+5": 5},
            ["12.5", "1e3", "3000000000", "\t1", "1,200"],
        ),
        (
            "mass",
            {"1,200": 1200, "1,000,200": 1000200, "8.5": 8.5},
            ["7d", "NaN", "1e999", "8 kg"],
        ),
        (
            "birth_year",
            {"41.9BBY": 41, "-1.9BBY": -1, "8 BBY": 8},
            ["5ABY", "5bby", "BBY", "1e10"],
        ),
    ],
)
def test_parses_people_numeric_columns(spark, name, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert parse_texts(spark, PEOPLE_RULES.numbers[name].parse, expected) == expected


def test_to_whole_number_never_rounds(spark):
    expected = {"7.0": 7, " -7.00 ": -7, "7": 7} | dict.fromkeys(
        ["6.5", "7.01", ".0", "8/10"]
    )
    assert parse_texts(spark, to_whole_number, expected) == expected


def test_split_tags_deduplicates_and_preserves_order(spark):
    expected = {" Wet,arid , WET,,": ["wet", "arid"], ",": [], None: None}
    assert parse_texts(spark, split_tags, expected) == expected


def test_nullifies_only_exact_placeholders_in_string_columns(spark):
    placeholders = ["unknown", "none", "null", "na", "", None]
    other_values = ["NA", "n/a", " na"]
    df = spark.createDataFrame(
        [(text, text, [text], 0) for text in placeholders + other_values],
        "`a.b` string, kept string, list array<string>, number int",
    )
    cleaned_df = nullify_placeholders(df, exclude=["kept"])
    expected = [(None, text, [text], 0) for text in placeholders]
    expected += [(text, text, [text], 0) for text in other_values]
    assert_rows(cleaned_df, expected)
    assert_rows(nullify_placeholders(cleaned_df, exclude=["kept"]), expected)


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_parsing_error_includes_column_and_value(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.createDataFrame([("1",), (None,), ("12.5",)], "height string")
    formats = {"height": NumberFormat("int")}
    assert_rows(
        parse_numbers(df.replace("12.5", "12"), formats), [(1,), (None,), (12,)]
    )
    with pytest.raises(PySparkException, match=r"height: '12\.5'"):
        parse_numbers(df, formats).collect()


def test_projections_preserve_order_and_reject_invalid_arguments(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_columns(df, ["c", "a"]).first() == (3, 1)
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a", "c"]
    assert replace_columns(df, {"b": F.lit(9)}).first() == (1, 9, 3)
    for invalid_call in (
        lambda: select_columns(df, ["d"]),
        lambda: rename_columns(df, {"d": "e"}),
        lambda: rename_columns(df, {"a": "b"}),
        lambda: replace_columns(df, {"d": F.lit(9)}),
        lambda: NumberFormat("float"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_placeholders_and_exclusions_are_configurable(spark, make_data):
    input_dir = make_data(
        raw_people=[{"url": "u", "edited": "?", "name": "?", "gender": "none"}]
    )
    person = clean_people(
        spark, input_dir, placeholders=["?"], exclude=["edited"]
    ).first()
    assert (person.name, person.edited, person.gender) == (None, "?", "none")


def test_clean_planets_accepts_custom_placeholders(spark, make_data):
    input_dir = make_data(
        raw_planets=[{"url": "u", "edited": "1", "rotation_period": "unknown"}]
    )
    planet = clean_planets(
        spark, input_dir, strict=True, placeholders=["unknown"]
    ).first()
    assert planet.rotation_period is None


@pytest.mark.parametrize(
    ("job", "collection", "sound", "unsound"),
    [
        (clean_people, "people", {"height": "unknown"}, {"birth_year": "8ABY"}),
        (
            clean_planets,
            "planets",
            {"rotation_period": "24"},
            {"rotation_period": "unknown"},
        ),
    ],
)
def test_strict_mode_failure_preserves_existing_table(
    spark, make_data, root, job, collection, sound, unsound
):
    def write_input(url: str, values: dict) -> str:
        return make_data(
            **{f"raw_{collection}": [{"url": url, "edited": "1", **values}]}
        )

    job(spark, write_input("old", sound), root=root, strict=True)
    with pytest.raises(Exception, match="Unreadable number"):
        job(spark, write_input("new", unsound), root=root, strict=True)
    assert_rows(
        TableStore(spark, root).read(f"clean_{collection}").select("url"), [("old",)]
    )


def test_every_row_is_either_cleaned_or_quarantined_unchanged(spark, odd_dir, root):
    errors_df = quarantine_unparsable(spark, odd_dir, root=root)
    store = TableStore(spark, root)
    for name in ("people", "planets"):
        raw_df = read_input(spark, odd_dir, f"raw_{name}")
        table_errors_df = errors_df.where(F.col("table_name") == f"raw_{name}")
        expected = (
            raw_df.join(table_errors_df, ["url", "edited"], "left_semi")
            .select(*raw_df.columns)
            .collect()
        )
        assert_rows(store.read(("quarantine", name)), expected)
        assert 0 < store.read(f"clean_{name}").count() == raw_df.count() - len(expected)
