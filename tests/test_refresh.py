"""Tests for the pipelines that ingest API responses into tables and update those tables."""

import pytest
from pyspark.sql.types import StructType

from quayside.errors import MissingPagesError, QuaysideError
from quayside.plans.any_endpoint import clean_any_endpoint, ingest_any_endpoint
from quayside.plans.links import homeworlds
from quayside.plans.refresh import (
    rebuild_clean_table,
    ingest_people,
    refresh_homeworlds,
    refresh_planets,
)
from quayside.plans.updates import (
    IncrementalHomeworlds,
    merge_fetched_people,
    upsert_people,
)
from quayside.sources.inputs import read_input, read_raw_tables
from quayside.sources.records import parse_records, read_record_files
from quayside.storage.tables import TableStore
from tests.builders import failing, page, make_response, read_stored_files
from tests.comparison import assert_rows

PLANET_URL = "https://example.org/planets/1/"
PERSON = {
    "name": "Luke Skywalker",
    "height": "172",
    "mass": "77",
    "birth_year": "19BBY",
    "homeworld": PLANET_URL,
}
PLANET = {"name": "Tatooine", "rotation_period": "23", "url": PLANET_URL}
HOMEWORLD = ("Luke Skywalker", PLANET_URL, 77.0, "Tatooine", PLANET_URL)


def make_response_log(people: list[dict], planets: list[dict]) -> list[dict]:
    return [
        make_response(1, "people/1", page(people)),
        make_response(2, "planets/1", page(planets)),
    ]


def test_refresh_enriches_people_with_homeworld_name(spark, make_data, root):
    input_dir = make_data(api_responses=make_response_log([PERSON], [PLANET]))
    for _ in range(2):
        result_df = refresh_homeworlds(spark, input_dir, root=root, strict=True)
        assert result_df.columns == [
            "name",
            "homeworld",
            "mass",
            "homeworld_name",
            "url",
        ]
        assert_rows(result_df, [HOMEWORLD])
    store = TableStore(spark, root)
    assert store.read("raw_people").first().birth_year == "19BBY"
    assert store.read("clean_people").select("height", "birth_year").first() == (
        172,
        19,
    )
    assert store.read("raw_planets").first().rotation_period == "23"
    assert store.read("clean_planets").first().rotation_period == 23


def test_failed_run_resumes_from_completed_tables(spark, make_data, root, empty_dir):
    input_dir = make_data(
        api_responses=make_response_log(
            [PERSON], [PLANET | {"rotation_period": "unknown"}]
        )
    )
    with pytest.raises(Exception, match="Unreadable number"):
        refresh_homeworlds(spark, input_dir, root=root, strict=True, run_id="monday")
    completed_files = read_stored_files(root)
    assert not TableStore(spark, root).exists("homeworlds")

    assert_rows(
        refresh_homeworlds(spark, empty_dir, root=root, run_id="monday"), [HOMEWORLD]
    )
    assert completed_files.items() <= read_stored_files(root).items()
    assert refresh_homeworlds(spark, empty_dir, root=root, run_id="tuesday").isEmpty()


def test_planet_cleaning_step_can_be_rerun_independently(spark, make_data, root):
    periods = {"Tatooine": 23, "Alderaan": 24, "Naboo": 26}
    planets = [
        {"name": name, "rotation_period": str(hours)} for name, hours in periods.items()
    ]
    refresh_planets(
        spark, make_data(api_responses=make_response_log([], planets)), root=root
    )
    rebuilt_df = rebuild_clean_table(TableStore(spark, root), "planets", strict=True)
    assert dict(rebuilt_df.dtypes)["rotation_period"] == "int"
    assert_rows(rebuilt_df.select("name", "rotation_period"), periods.items())


def test_ingest_keeps_latest_successful_response_and_reports_missing_pages(
    spark, make_data, root, caplog
):
    responses = [
        make_response(1, "people/1", page([{"name": "stale"}])),
        make_response(2, "people/1", page([{"name": "fresh"}])),
        make_response(3, "people/1", page([{"name": "from an error page"}]), 502),
        make_response(4, "people/2", None, None),
    ]
    raw_df = ingest_people(spark, make_data(api_responses=responses), root=root)
    assert_rows(raw_df.select("name"), [("fresh",)])
    store = TableStore(spark, root)
    assert_rows(
        store.read(("missing_pages", "people")), [("people/2", 4, None, "timeout")]
    )
    assert "1 page(s) have no good response" in caplog.text

    with pytest.raises(MissingPagesError):
        ingest_people(
            spark, make_data(api_responses=responses[2:]), root=root, strict=True
        )
    assert_rows(store.read("raw_people").select("name"), [("fresh",)])


def test_unquoted_numbers_are_ingested_verbatim(spark, make_data):
    responses = [
        make_response(
            1, "people/1", '{"results": [{"height": 172, "mass": 12345678.50}]}'
        )
    ]
    raw_df = ingest_people(spark, make_data(api_responses=responses))
    assert_rows(raw_df.select("height", "mass"), [("172", "12345678.50")])


def test_ingest_any_endpoint_infers_schema_with_all_fields(spark, make_data):
    records = [
        {
            "name": "a",
            "crew": 2,
            "length": 1,
            "hull": {"decks": [1, 2], "shield": True},
        },
        {"name": "line\nbreak", "length": 1.5, "rare.field": None, "code": 7},
        {"code": "x", "pilots": []},
    ]
    responses = [
        make_response(1, "ships/1", page(records)),
        make_response(2, "people/1", page([PERSON])),
    ]
    input_dir = make_data(api_responses=responses)
    raw_df = ingest_any_endpoint(spark, input_dir, endpoint="ships")
    assert dict(raw_df.dtypes) == {
        "code": "string",
        "crew": "bigint",
        "hull": "struct<decks:array<bigint>,shield:boolean>",
        "length": "double",
        "name": "string",
        "pilots": "array<string>",
        "rare.field": "string",
    }
    assert_rows(
        raw_df,
        [
            (None, 2, ([1, 2], True), 1.0, "a", None, None),
            ("7", None, None, 1.5, "line\nbreak", None, None),
            ("x", None, None, None, None, [], None),
        ],
    )
    with pytest.raises(QuaysideError, match="No fields"):
        ingest_any_endpoint(spark, input_dir, endpoint="moons")


def test_inferred_and_declared_schemas_yield_same_rows(spark, data_dir):
    declared_df = ingest_people(spark, data_dir)
    inferred_df = ingest_any_endpoint(spark, data_dir)
    assert set(inferred_df.columns) > set(declared_df.columns)
    assert_rows(inferred_df.select(*declared_df.columns), declared_df.collect())


def test_record_files_preserve_case_colliding_and_empty_fields(
    spark, empty_dir, tmp_path
):
    lines = [
        '{"Id": 1, "id": "x", "OBJECT<": {}}',
        "",
        '{"id": "y", "list": [{"a": 1, "A": 2}]}',
    ]
    (tmp_path / "records.json").write_text("\n".join(lines))
    raw_df = ingest_any_endpoint(spark, empty_dir, record_files=str(tmp_path))
    assert raw_df.columns == ["Id", "OBJECT<", "id_", "list"]
    assert_rows(raw_df, [(1, {}, "x", None), (None, None, "y", [(2, 1)])])


def test_clean_any_endpoint_handles_arbitrary_fields(spark, make_data, root):
    people = [
        {
            "height": -1.9,
            "mass": "1,000",
            "Mass": "none",
            "record_no": {"a": "na", "b": None},
        },
        {"height": 3e9, "mass": "heavy", "Mass": True},
    ]
    other_records = [{"height": "na", "tags": ["na"], "void": {}}]
    responses = [
        make_response(1, "people/1", page(people)),
        make_response(2, "../1", page(other_records)),
    ]
    input_dir = make_data(api_responses=responses)
    expected = [
        ("people", 1, 1, "height", "int", "-1", None, None),
        ("people", 1, 1, "mass", "double", None, 1000.0, None),
        ("people", 1, 1, "Mass", "string", None, None, None),
        ("people", 1, 1, "record_no", "struct", None, None, 1),
        ("people", 1, 2, "height", "int", None, None, None),
        ("people", 1, 2, "mass", "double", None, None, None),
        ("people", 1, 2, "Mass", "string", "true", None, None),
        ("people", 1, 2, "record_no", "struct", None, None, None),
        ("..", 2, 1, "height", "string", None, None, None),
        ("..", 2, 1, "tags", "array", None, None, 1),
        ("..", 2, 1, "void", "struct", None, None, 0),
    ]
    cells_df = clean_any_endpoint(spark, input_dir, root=root)
    with pytest.raises(Exception, match="Unreadable number"):
        clean_any_endpoint(spark, "unused", root=root, landed=["people"], strict=True)
    assert_rows(cells_df, expected)
    rerun_df = clean_any_endpoint(
        spark, "unused", root=root, landed=[".."], exclude=["height"]
    )
    assert_rows(rerun_df.select("cell").dropna(), [("na",)])


def test_empty_input_with_declared_schema_returns_empty_table(spark, tmp_path):
    (tmp_path / "records.json").touch()
    records_df = read_record_files(spark, str(tmp_path)).select("record")
    parsed_df = parse_records(records_df, StructType().add("name", "string"))
    assert (parsed_df.columns, parsed_df.count()) == (["name"], 0)


def test_lookup_join_keys_and_columns_are_configurable(spark, make_data):
    input_dir = make_data(
        raw_people=[{"url": "p", "edited": "1", "height": "7", "gender": "Ice"}],
        raw_planets=[
            {"url": "w", "edited": "1", "name": "Ice", "rotation_period": "30"}
        ],
    )
    options = {
        "left_on": "gender",
        "right_on": "name",
        "bring": {"rotation_period": "day"},
    }
    result_df = homeworlds(spark, input_dir, keep=["height"], **options)
    assert result_df.first().asDict() == {"height": 7, "day": 30}


def test_repeated_or_failed_upsert_leaves_values_unchanged(spark, odd_dir, root):
    merged_rows = upsert_people(spark, odd_dir, root=root).drop("action").collect()
    store = TableStore(spark, root)
    with pytest.raises(Exception, match="made to fail"):
        merge_fetched_people(
            store, failing(read_input(spark, odd_dir, "api_responses"))
        )
    assert_rows(store.read("current_people").drop("action"), merged_rows)
    assert_rows(
        upsert_people(spark, odd_dir, root=root),
        [(*row, "kept") for row in merged_rows],
    )


def test_incremental_update_writes_only_affected_people(spark, make_data, root):
    def make_raw_tables(people: list[tuple], planets: list[tuple]) -> list:
        input_dir = make_data(
            raw_people=[
                dict(zip(("url", "edited", "homeworld"), p, strict=True))
                for p in people
            ],
            raw_planets=[
                dict(zip(("url", "edited", "name"), p, strict=True)) for p in planets
            ],
        )
        return list(read_raw_tables(spark, input_dir).values())

    def read_state():
        return table.read().select("person_url", "homeworld_name", "change")

    table = IncrementalHomeworlds(spark, root)
    people = [
        ("stays", "1", "a"),
        ("renamed", "1", "b"),
        ("waits", "1", "c"),
        ("moves", "1", "b"),
    ]
    table.apply(*make_raw_tables(people, [("a", "1", "A"), ("b", "1", "B")]))
    initial_rows = read_state().collect()
    initial_files = read_stored_files(root)
    new_people_df, new_planets_df = make_raw_tables(
        [("moves", "2", "a"), ("born", "2", "c"), ("stays", "0", "b")],
        [("b", "2", "New B"), ("c", "2", "C"), ("a", "0", "Old A")],
    )
    with pytest.raises(Exception, match="made to fail"):
        table.apply(failing(new_people_df), new_planets_df)
    assert_rows(read_state(), initial_rows)

    for _ in range(2):
        table.apply(new_people_df, new_planets_df)
        assert_rows(
            read_state(),
            [
                ("stays", "A", "same"),
                ("renamed", "New B", "changed"),
                ("waits", "C", "changed"),
                ("moves", "A", "changed"),
                ("born", "C", "added"),
            ],
        )
    assert initial_files.items() <= read_stored_files(root).items()
    assert spark.read.parquet(f"{root}/current_homeworlds/data/*").count() == 4 + 4
