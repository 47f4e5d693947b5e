"""Small test cases with hand-computed results, covering ties, nulls and invariants."""

from datetime import date, timedelta

import pytest

from quayside.cli import find_jobs
from tests.builders import (
    FILM_COLUMNS,
    START_TIME,
    make_csv_archive,
    page,
    make_response,
    make_submission_tables,
)
from tests.comparison import assert_rows


@pytest.fixture
def run(spark, make_data):
    """Return a function that runs a job by name on the given input tables."""
    return lambda job_name, **tables: find_jobs()[job_name](spark, make_data(**tables))


def make_raw_records(fields: str, *rows: tuple) -> list[dict]:
    """Build raw records from ``(url, edited, *fields)`` tuples."""
    return [
        dict(zip(["url", "edited", *fields.split()], row, strict=True)) for row in rows
    ]


def make_submissions(*entries: tuple) -> dict[str, list[dict]]:
    """Build submissions from ``(filename, *rows)``, numbered from 1 and submitted an hour apart."""
    return make_submission_tables(
        *({"filename": name, "rows": rows} for name, *rows in entries)
    )


def test_source_records_infer(run):
    records = [
        {"n": 1, "x": 1, "X": None, "mixed": 1, "list": [], "inner": {}, "flag": True},
        {"n": None, "x": 2**63, "mixed": "1"},
    ]
    responses = [
        make_response(1, "a/1", page([{"replaced": 1}])),
        make_response(2, "a/1", page(records)),
    ]
    expected = [
        ("n", "bigint", 2, 1),
        ("x", "double", 2, 0),
        ("X", "string", 1, 1),
        ("mixed", "string", 2, 0),
        ("list", "array", 1, 0),
        ("inner", "struct", 1, 0),
        ("flag", "boolean", 1, 0),
    ]
    assert_rows(
        run("source_records_infer", api_responses=responses).drop("endpoint"), expected
    )


def test_record_schema_drift(run):
    records_by_day = {
        1: [{"a": 1, "b": "x"}, {"a": 1.5}],
        2: [],
        4: [{"a": "1", "b": "x", "c": None}],
    }
    responses = [
        make_response(
            day, "people/1", page(records), requested_at=START_TIME.replace(day=day)
        )
        for day, records in records_by_day.items()
    ]
    drift_date = date(2025, 3, 4)
    expected = [
        (drift_date, "a", "number", "vanished", 2),
        (drift_date, "a", "string", "appeared", 1),
    ]
    assert_rows(
        run("record_schema_drift", api_responses=responses).drop("endpoint"), expected
    )


def test_listing_completeness(run):
    responses = [
        make_response(
            1, "a/1", '{"count": 2, "results": [{"url": 1.10}, {"url": 1.1}, {}]}'
        ),
        make_response(2, "a/1", None, 500),
        make_response(
            3, "a/2", page([{"url": "x"}, {"url": "x"}], count=2), listing_id=2
        ),
        make_response(4, "a/3", page([], count="0"), listing_id=3),
        make_response(5, "a/4", None, None, listing_id=4),
    ]
    expected = [
        (1, 2, 1, 1, 3, 2, 2, True),
        (2, 1, 1, 1, 2, 1, 2, False),
        (3, 1, 1, 1, 0, 0, None, False),
        (4, 1, 1, 0, 0, 0, None, False),
    ]
    assert_rows(
        run("listing_completeness", api_responses=responses).drop("endpoint"), expected
    )


def test_planet_refresh_changes(run):
    old = [("same", "1", "S", "9"), ("same", "2", None, "7"), ("b", "5", "B", "1")]
    new = [("same", "3", None, 7), ("b", "4", "B", "1"), ("b", "4", "b", None)]
    old = [*old, ("gone", "1", "G", "1")]
    new = [*new, ("new", "1", "N", 1), ("x", None, "X", 1)]
    changes_df = run(
        "planet_refresh_changes",
        raw_planets=make_raw_records("name diameter", *old),
        api_responses=[
            make_response(1, "planets/1", page(make_raw_records("name diameter", *new)))
        ],
    )
    expected = [
        ("b", "changed", ["name", "diameter"], "5", "4"),
        ("gone", "removed", [], "1", None),
        ("new", "added", [], None, "1"),
    ]
    assert_rows(changes_df, expected)


def test_homeworld_join_audit_matches_join_row_count(run):
    links = ["once", "twice", "twice", "Once", None, "na"]
    tables = {
        "raw_people": make_raw_records(
            "homeworld", *((str(n), "1", link) for n, link in enumerate(links))
        ),
        "raw_planets": make_raw_records(
            "", ("once", "1"), ("twice", "1"), ("twice", "2"), ("na", "1")
        ),
    }
    expected = [
        ("once", "matched", 1, 1, 1),
        ("twice", "multiplied", 2, 2, 4),
        ("Once", "unmatched", 1, 0, 1),
        ("", "missing", 2, 0, 2),
    ]
    assert_rows(run("homeworld_join_audit", **tables), expected)
    assert run("homeworlds", **tables).count() == sum(row[-1] for row in expected)


def test_repair_homeworld_links(run):
    people = [("a", "1", "?"), ("a", "2", "https://w/1/"), ("b", "1", " W/1// ")]
    repaired_df = run(
        "repair_homeworld_links",
        raw_people=make_raw_records(
            "homeworld", *people, ("c", "1", "none"), ("d", "1", "w/2")
        ),
        raw_planets=make_raw_records(
            "name", ("https://w/1/", "1", "Safe"), ("http://w/1", "1", "unknown")
        ),
    )
    expected = [
        ("a", "exact", "https://w/1/", "Safe"),
        ("b", "repaired", "http://w/1", "unknown"),
        ("c", "missing", None, None),
        ("d", "unmatched", None, None),
    ]
    assert_rows(repaired_df, expected)


def test_planet_resident_stats(run):
    masses = {"b": "1,000", "a": "1e3", "c": "10", "d": " 30 ", "e": "heavy"}
    people = [
        ("c", "0", "w", "9999"),
        *((url, "1", "w", mass) for url, mass in masses.items()),
    ]
    stats_df = run(
        "planet_resident_stats",
        raw_people=make_raw_records("homeworld mass", *people, people[1]),
        raw_planets=make_raw_records("name", ("w", "1", "W"), ("bare", "1", "none")),
    )
    expected = [
        ("w", "W", 5, 4, 510.0, 515.0, "a"),
        ("bare", "none", 0, 0, None, None, None),
    ]
    assert_rows(stats_df, expected)


def test_residents_reconcile(run):
    people = [
        ("both", "1", "w"),
        ("shy", "1", "w"),
        ("moved", "1", "w"),
        ("moved", "2", "gone"),
    ]
    mismatches_df = run(
        "residents_reconcile",
        raw_people=make_raw_records("homeworld", *people),
        raw_planets=make_raw_records(
            "residents", ("w", "1", ["both", "moved", "who", "who", None])
        ),
    )
    expected = [
        ("w", "shy", "not_listed", "w"),
        ("w", "moved", "not_claimed", "gone"),
        ("w", "who", "unknown_person", None),
    ]
    assert_rows(mismatches_df, expected)


def test_residents_reconcile_with_null_links_duplicates_and_multi_planet_residents(run):
    people = [
        ("twice", "1", "w"),
        ("twice", "1", "w"),
        ("away", "1", "w"),
        ("lost", "1", None),
    ]
    people += [(None, "1", "w"), ("", "1", ""), ("stray", None, "gone")]
    planets = [
        ("w", "1", ["away"]),
        ("w", "2", ["twice", "lost"]),
        ("w", "2", ["twice", "lost"]),
    ]
    planets += [
        ("v", None, ["twice", "away"]),
        (None, "1", ["away", "lost", "?"]),
        ("", "1", None),
    ]
    mismatches_df = run(
        "residents_reconcile",
        raw_people=make_raw_records("homeworld", *people),
        raw_planets=make_raw_records("residents", *planets),
    )
    expected = [
        ("v", "twice", "not_claimed", "w"),
        ("v", "away", "not_claimed", "w"),
        (None, "away", "not_claimed", "w"),
        ("w", "lost", "not_claimed", None),
        ("w", "away", "not_listed", "w"),
        ("w", None, "not_listed", "w"),
        ("", "", "not_listed", ""),
    ]
    assert_rows(mismatches_df, expected)


def test_resolve_people_links(run):
    resources = [
        {"url": url, "endpoint": "films", "name": url.upper()} for url in "aab"
    ]
    people = [("p", "1", ["a"], ["a"]), ("p", "2", ["b", None, "a", "?", "b"], [])]
    resolved_df = run(
        "resolve_people_links",
        raw_people=make_raw_records("films species", *people),
        linked_resources=resources,
    )
    assert_rows(resolved_df, [("p", ["B", None, "A", None, "B"], [], None, None)])


def test_dangling_links(run):
    people = [("b", "1", "W", ["f", "f", None]), ("b", "2", "w", ["f", "na"])]
    dangling_df = run(
        "dangling_links",
        raw_people=make_raw_records("homeworld films", *people, ("a", "1", "W", None)),
        raw_planets=make_raw_records("residents", ("w", "1", ["a", "w"])),
    )
    expected = [
        ("raw_people", "homeworld", "W", 2, "a"),
        ("raw_people", "films", "f", 1, "b"),
        ("raw_planets", "residents", "w", 1, "w"),
    ]
    assert_rows(dangling_df, expected)


def test_people_history(run):
    masses = [
        ("4", "1000"),
        ("1", "1,000"),
        ("10", "1e3"),
        ("2", "na"),
        ("2", "na"),
        ("3", None),
    ]
    history_df = run(
        "people_history",
        raw_people=make_raw_records("mass", *(("p", *row) for row in masses)),
    )
    expected = [(1, 1000.0, "1", "2"), (2, None, "2", "4"), (3, 1000.0, "4", None)]
    assert_rows(history_df.drop("url", "name", "homeworld"), expected)


def test_placeholder_census(run):
    names = ["na", "na", "NA", " ", "n/a", None, "nah"]
    people = make_raw_records(
        "name films", *((str(n), "1", name, ["na"]) for n, name in enumerate(names))
    )
    expected = [("na", 2, True), ("NA", 1, False), (" ", 1, False), ("n/a", 1, False)]
    counts_df = run("placeholder_census", raw_people=people)
    assert_rows(counts_df, [("raw_people", "name", *row) for row in expected])


def test_profile_raw_columns(run):
    masses = [" -2 ", "1e1", "1e1", "1,000", "🌙" * 6, "unknown", None]
    people = make_raw_records(
        "mass", *((str(n), "1", mass) for n, mass in enumerate(masses))
    )
    profile_df = run("profile_raw_columns", raw_people=people).drop("table_name")
    expected = [
        ("mass", 7, 2, 4, 6, 3, -2.0, 10.0),
        ("height", 7, 7, 0, None, 0, None, None),
    ]
    assert_rows(profile_df.where("column_name IN ('mass', 'height')"), expected)


def test_check_field_rules(run):
    masses = ["1", " 5 ", "6", "2.5", "1,000", "none"]
    columns = (
        "rule_id",
        "column_name",
        "value_type",
        "required",
        "min_value",
        "max_value",
    )
    rules = [
        (1, "mass", "int", True, 1.0, 5.0),
        (2, "mass", "double", False, 3.0, None),
        (3, "mass", "string", False, 3.0, None),
        (4, "films", "string", False, None, None),
    ]
    results_df = run(
        "check_field_rules",
        raw_people=make_raw_records(
            "mass", *((str(n), "1", mass) for n, mass in enumerate(masses))
        ),
        field_rules=[
            dict(zip(columns, r, strict=True), table_name="raw_people") for r in rules
        ],
    )
    expected = [
        (1, True, 1, 2, 1, False),
        (2, True, 0, 1, 2, False),
        (3, True, 0, 0, 0, True),
        (4, False, None, None, None, False),
    ]
    assert_rows(results_df, expected)


def test_learn_field_bounds(run):
    heights = ["1", "10", "11", "12", "500", "unknown"]
    api_records = [
        {"height": height, "mass": 1} for height in (3, 4, "18", 19, 20, "tall")
    ]
    bounds_df = run(
        "learn_field_bounds",
        raw_people=make_raw_records(
            "height", *((str(n), "1", h) for n, h in enumerate(heights))
        ),
        api_responses=[make_response(1, "people/1", page(api_records))],
    )
    expected = [
        ("height", 4.0, 18.0, 5, 1, 2),
        ("mass", None, None, 6, 0, 0),
        ("birth_year", None, None, 0, 0, 0),
    ]
    assert_rows(bounds_df, expected)


def test_check_columns(run):
    columns = [(name, "string") for name in ("names", "nam", None, " RATING ", "actor")]
    tables = make_submission_tables(
        {"filename": "a", "rows": [], "frame_columns": columns},
        {"filename": "b", "rows": [], "frame_columns": FILM_COLUMNS[::-1]},
    )
    expected = [
        ("name", "names", 1),
        ("lead_actor", None, None),
        ("rating", " RATING ", 0),
    ]
    assert_rows(run("check_columns", **tables), [(1, *row) for row in expected])


def test_check_partition_keys_matches_submission_validation(run):
    tables = make_submissions(
        *((name,) for name in (None, "", "_a/*", "_a*", ".a", "År", "år", "x=1 %"))
    )
    expected = [
        ("", "empty", 2),
        ("_a/*", "path", 1),
        ("_a*", "pattern", 1),
        (".a", "hidden", 1),
        ("År", "case_clash", 1),
        ("år", "case_clash", 1),
        ("x=1 %", "ok", 1),
    ]
    assert_rows(run("check_partition_keys", **tables), expected)
    accepted_df = run("submit_validated", **tables).where("accepted").select("filename")
    assert_rows(accepted_df, [row[:1] for row in expected[-3:]])


def test_check_repeated_films(run):
    rows = [(None, "x", "1"), (None, "x", "1"), ("A", "x", "7"), (" a", "X ", "07")]
    rows += [("a", "x", None), ("", "", "1"), ("", "", "1")]
    tables = make_submissions(("f", *rows), ("g", ("a", "x", "1")))
    expected = [(1, "a", "x", 3, 2, 2), (1, "", "", 2, 5, 1)]
    assert_rows(run("check_repeated_films", **tables), expected)


def test_check_repeated_films_with_rare_ratings_null_ids_and_duplicates(run):
    common_ratings = [str(n) for n in range(70)] * 3
    ratings_by_key = {
        (1, "many"): [*common_ratings, None, ""],
        (1, "rare"): ["a", "a", "A", " a"],
        (1, "mixed"): ["b", "1"],
        (1, "unrated"): [None, None],
        (2, "mixed"): ["c"],
        (2, None): ["d", "e"],
        (None, "stray"): ["1", "f", "f"],
    }
    rows = [
        {
            "submission_id": submission_id,
            "row_no": n,
            "name": name,
            "lead_actor": "x",
            "rating": rating,
        }
        for (submission_id, name), ratings in ratings_by_key.items()
        for n, rating in enumerate(ratings)
    ]
    rows += [{"submission_id": 3, "name": "", "lead_actor": " ", "rating": "g"}] * 2
    expected = [
        (1, "many", "x", 212, 0, 71),
        (1, "rare", "x", 4, 0, 3),
        (1, "mixed", "x", 2, 0, 2),
        (1, "unrated", "x", 2, 0, 0),
        (None, "stray", "x", 3, 0, 2),
        (3, "", "", 2, None, 1),
    ]
    assert_rows(run("check_repeated_films", submission_rows=rows), expected)


def test_load_extra_columns(run):
    files = make_csv_archive(
        {"f": ',name,Rating,,note\n0,n, NA,x,"a,b",more\n\n1,n,"",x\n2,n,7\n'}
    )
    expected = [(0, 3, "Rating", " NA"), (0, 5, "note", "a,b"), (2, 3, "Rating", "7")]
    assert_rows(
        run("load_extra_columns", film_files=files).drop("partition_key"), expected
    )


def test_infer_csv_types(run):
    files = make_csv_archive(
        {"f": ",a,b,c,d,e\n0, +1,1,TRUE,1,\n1,2,1e3, false,NA\n2,,,,,,7\n", "g": ""}
    )
    expected = [
        (2, "a", "bigint", 2, 1),
        (3, "b", "double", 2, 1),
        (4, "c", "boolean", 2, 1),
        (5, "d", "string", 2, 1),
        (6, "e", "empty", 0, 3),
    ]
    assert_rows(run("infer_csv_types", film_files=files).drop("filename"), expected)


def test_submission_rounds(run):
    invalid = ("f", ("n", "a", "11"))
    rounds_df = run(
        "submission_rounds",
        **make_submissions(invalid, invalid, ("f",), ("f",), invalid, (None,)),
    )
    hour = timedelta(hours=1)
    expected = [
        ("f", 1, 3, START_TIME + hour, 7200, 3),
        ("f", 2, 1, START_TIME + 4 * hour, 0, 4),
        ("f", 3, 1, START_TIME + 5 * hour, 0, None),
    ]
    assert_rows(rounds_df, expected)


def test_resubmission_changes(run):
    a, b = ("a", "x", "7"), ("b", "x", "1")
    tables = make_submissions(
        ("f", a, a), ("f", ("a", "x", "11")), ("f", b, ("a", "x", "07")), ("f", a, b)
    )
    changes_df = run("resubmission_changes", **tables).select(
        "submission_id", "name", "delta"
    )
    assert_rows(changes_df, [(1, "a", 2), (3, "a", -1), (3, "b", 1)])


def test_duplicate_submissions(run):
    a, b = ("a", "x", "7"), ("b", "x", "1")
    tables = make_submissions(
        ("f", a, b),
        ("g", b, ("a", "x", "+7")),
        ("f", a, b),
        ("h", a, b, b),
        ("i",),
        ("j",),
    )
    expected = [(2, "g", 1, False, 2), (3, "f", 1, True, 2)]
    assert_rows(run("duplicate_submissions", **tables), expected)


def test_film_ratings(run):
    tables = make_submissions(
        ("f", ("a", "x", "0")),
        ("f", ("A ", "x", "2"), ("A ", "x", "2"), ("NA", "", "5")),
        ("g", ("a", " X", "8")),
    )
    expected = [("a", "x", 3, 2, 4.0, 2, 8), ("na", "", 1, 1, 5.0, 5, 5)]
    assert_rows(run("film_ratings", **tables), expected)


def test_top_films_per_actor(run):
    ratings = [("c", "7"), ("b", "7"), ("z", "6"), ("Z", "8"), ("y", "9")]
    tables = make_submissions(
        ("f", *((name, "x", rating) for name, rating in ratings), ("only", "w", "0"))
    )
    expected = [("x", 1, "y", 1, 9.0), ("x", 2, "z", 2, 7.0), ("x", 3, "b", 1, 7.0)]
    assert_rows(
        run("top_films_per_actor", **tables), [*expected, ("w", 1, "only", 1, 0.0)]
    )


def test_suspect_rating_files(run):
    tables = make_submissions(
        ("low", *[("a", "x", "1")] * 10, ("A", "x", "9")),
        ("few", *[("a", "x", "4")] * 9),
        ("near", *[("b", "x", "3")] * 10),
        ("one", ("b", "x", "5")),
        ("none",),
    )
    expected = [
        ("low", 10, 3.0, True),
        ("few", 9, 3.0, False),
        ("near", 10, 2.0, False),
        ("one", 1, 2.0, False),
        ("none", 0, None, False),
    ]
    assert_rows(run("suspect_rating_files", **tables), expected)


def test_people_film_ratings(run):
    ratings_df = run(
        "people_film_ratings",
        raw_people=make_raw_records(
            "films", ("p", "1", ["a", "a", "b", "c", "?", None]), ("q", "1", None)
        ),
        linked_resources=[
            {"url": url, "endpoint": "films", "name": url.upper()} for url in "aabc"
        ],
        **make_submissions(("f", ("a", "x", "1"), (" a", "y", "3"), ("b", "x", "8"))),
    )
    assert_rows(ratings_df, [("p", 4, 2, 5.0), ("q", 0, 0, None)])
