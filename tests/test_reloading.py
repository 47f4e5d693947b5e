"""Tests for reloading, backfilling and compacting the film table, and reading published lists."""

import pytest

from quayside.errors import NotStoredError, UnsafeKeyError
from quayside.plans.film_files import load_film_files
from quayside.plans.films import FilmTable, read_submissions
from quayside.plans.publishing import partition_reload, read_published_lists
from quayside.plans.reloading import (
    backfill_film_keys,
    compact_film_table,
    reload_film_key,
)
from tests.builders import (
    FILM_COLUMNS,
    START_TIME,
    make_csv_archive,
    crash_before_commit,
    read_stored_files,
    make_submission_tables,
)
from tests.comparison import assert_rows


@pytest.fixture
def data(make_data) -> str:
    header = "name,lead_actor,rating\n"
    files = {
        key: f"{header}{key},x,1\n{key},x,2\n" for key in ("same", "changed", "emptied")
    }
    submission_tables = make_submission_tables(
        {"filename": "same", "rows": [("same", "x", "2"), ("same", "x", "01")]},
        {
            "filename": "changed",
            "rows": [("changed", "x", "1")] * 2 + [("", ' "NA"\n', "3")],
        },
        {"filename": "changed", "rows": [("rejected", "x", "11")]},
        {"filename": "emptied", "rows": []},
        {"filename": "new: 1", "rows": []},
    )
    return make_data(film_files=make_csv_archive(files), **submission_tables)


def test_reload_modifies_only_requested_keys(spark, data, root, caplog):
    reload_film_key(spark, data, root=root, keys=["absent"])
    assert "no file under the key 'absent'" in caplog.text
    with open(f"{root}/film_files/same", "a") as file:
        file.write("not reloaded,x,9\n")
    keys = ["changed", "emptied", "new: 1", "changed"]
    files_before = {
        path: text
        for path, text in read_stored_files(root).items()
        if path.name not in keys
    }

    expected = [
        ("same", "same", "x", 1),
        ("same", "same", "x", 2),
        ("changed", None, ' "NA"\n', 3),
    ]
    reloaded_df = reload_film_key(spark, data, root=root, keys=keys)
    assert_rows(reloaded_df, expected + [("changed", "changed", "x", 1)] * 2)
    assert files_before.items() <= read_stored_files(root).items()
    assert FilmTable(spark, root).catalog().count() == 4
    with pytest.raises(UnsafeKeyError):
        reload_film_key(spark, data, root=root, keys=["../same"])


def test_backfill_loads_stale_and_missing_keys_idempotently(spark, data, root):
    expected = [
        ("same", "fresh", 0, 0, 2),
        ("changed", "stale", 2, 1, 3),
        ("emptied", "stale", 0, 2, 0),
        ("new: 1", "missing", 0, 0, 0),
    ]
    assert_rows(backfill_film_keys(spark, data, root=root), expected)
    files_before = read_stored_files(f"{root}/films")
    rerun_df = backfill_film_keys(spark, data, root=root)
    assert_rows(rerun_df, [(row[0], "fresh", 0, 0, row[-1]) for row in expected])
    assert read_stored_files(f"{root}/films") == files_before


def test_older_file_does_not_overwrite_newer_submission(spark, data, root):
    reloaded_rows = (
        partition_reload(spark, data, root=root).drop("submission_id").collect()
    )
    assert_rows(load_film_files(spark, data, root=root), reloaded_rows)


def test_compaction_preserves_rows_for_every_key(spark, make_data, root):
    submissions = [
        {"filename": "a", "rows": [("old", "x", "1")]},
        {"filename": "b", "rows": [("", "x", "2")]},
        {
            "filename": "a",
            "rows": [("late", "x", "3")],
            "received_at": START_TIME.replace(month=6),
        },
        {
            "filename": "a",
            "rows": [("new", "x", "4")],
            "received_at": START_TIME.replace(month=4),
        },
        {"filename": "c", "rows": [], "received_at": START_TIME.replace(month=5)},
    ]
    expected = [
        ("a", 4, "new", "x", 4),
        ("b", 2, "", "x", 2),
        ("c", 5, None, None, None),
    ]
    assert_rows(
        compact_film_table(
            spark, make_data(**make_submission_tables(*submissions)), root=root
        ),
        expected,
    )
    table = FilmTable(spark, root)
    (load_id,) = table.loads()
    assert spark.read.parquet(f"{root}/films/loads/load={load_id}").count() == 2

    updated_tables = make_submission_tables(
        *submissions, {"filename": "b", "rows": [("later", "x", "5")]}
    )
    table.load_submissions(read_submissions(spark, make_data(**updated_tables)))
    with crash_before_commit("films/catalog"):
        table.compact()
    assert_rows(table.read(), [expected[0], ("b", 6, "later", "x", 5)])


def test_published_lists_round_trip_with_extra_columns(spark, make_data, root):
    columns = [(name, "string") for name in ("code", "", "void", "code")] + list(
        FILM_COLUMNS
    )
    extra_cells = [
        [("code", "007"), ("code", "8"), ("unlisted", "?")],
        [("code", "")],
        None,
    ]
    tables = make_submission_tables(
        {
            "filename": "a",
            "frame_columns": columns,
            "rows": [("n\n", "", "+1", c) for c in extra_cells],
        },
        {"filename": "b", "rows": [("NA", "x", "2")]},
    )
    for row, row_no in zip(
        tables["submission_rows"], (-5, 30_000, 10**10), strict=False
    ):
        row["row_no"] = row_no
    input_dir = make_data(**tables)
    codes = ["007", "", None]
    expected = [
        ("a", n, "n\n", "", 1, ["code", "void"], [c, None]) for n, c in enumerate(codes)
    ]
    published_df = read_published_lists(spark, input_dir, root=root)
    assert_rows(published_df, [*expected, ("b", 0, "NA", "x", 2, [], [])])

    single_list_df = read_published_lists(spark, input_dir, root=root, key="a")
    assert single_list_df.columns == ["code", "void", "name", "lead_actor", "rating"]
    assert_rows(single_list_df, [(code, None, "n\n", "", 1) for code in codes])
    with pytest.raises(NotStoredError):
        read_published_lists(spark, input_dir, root=root, key="c")
