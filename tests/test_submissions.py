"""Tests for validating, publishing and loading user submissions."""

import csv
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.errors import ContractError, UnsafeKeyError
from quayside.operators.contracts import Contract, Field
from quayside.operators.validation import validate
from quayside.plans import publishing_sql
from quayside.plans.feedback import (
    check_report,
    contract_change_impact,
    salvage_rejected_rows,
)
from quayside.plans.films import FILM_CONTRACT, FilmTable, read_submissions
from quayside.plans.history import films_as_of
from quayside.plans.publishing import (
    expire_submissions,
    partition_catalog,
    partition_reload,
    prune_staged_rows,
    submit_and_load,
)
from quayside.session import run_concurrently
from quayside.sources.inputs import SCHEMAS
from quayside.storage.journal import Journal
from quayside.storage.submissions import SubmissionStore
from quayside.storage.tables import TableStore
from tests.builders import (
    FILM_COLUMNS,
    failing,
    crash_after_commit,
    crash_before_commit,
    read_stored_files,
    make_submission_tables,
)
from tests.comparison import assert_matches_sql, assert_rows

KEY = "best_mikkelsen_films.csv"
NAMES = ["Rogue One: A Star Wars Story", "Bastarden", "Druk"]
ACTOR = "Mads Mikkelsen"


def films(spark, ratings: list, dtype: str = "bigint", actors=(ACTOR,) * 3):
    rows = list(zip(NAMES, actors, ratings, strict=False))
    return spark.createDataFrame(
        rows, f"name string, lead_actor string, rating {dtype}"
    )


def failures(df, contract=FILM_CONTRACT) -> list[tuple]:
    with pytest.raises(ContractError) as exc_info:
        validate(df, contract)
    return [tuple(failure) for failure in exc_info.value.failures]


def test_validation_reports_remaining_failures_after_each_fix(spark):
    invalid_df = films(spark, [7.0, 7.7, 11.0], "double", [None, ACTOR, ACTOR])
    assert failures(invalid_df) == [
        ("lead_actor", "not_null", 1),
        ("rating", "type", 1),
    ]
    assert failures(films(spark, [7.0, 7.7, 11.0], "double")) == [("rating", "type", 1)]
    assert failures(films(spark, [7, 8, 11])) == [("rating", "range", 1)]
    validate(films(spark, [7, 8, 10]), FILM_CONTRACT)


def test_validation_allows_extra_and_reordered_columns_but_rejects_missing(spark):
    df = films(spark, [0, 5, 10], "tinyint")
    extended_df = df.select(
        "rating", F.array("name").alias("x.y"), "lead_actor", "name"
    )
    validate(extended_df, FILM_CONTRACT)
    assert failures(df.withColumnRenamed("lead_actor", "Lead_Actor")) == [
        ("lead_actor", "present", 1)
    ]


def test_contract_error_includes_sample_values_and_row_numbers(spark):
    df = spark.range(0, 100, numPartitions=7).select(
        F.lit("n").alias("name"),
        F.lit("a").alias("lead_actor"),
        (F.col("id") / 4).cast("int").alias("rating"),
    )
    examples = "row 44: '11', row 45: '11', row 46: '11'"
    message = rf"'rating' fails 'range' in 56 row\(s\), such as {examples}$"
    with pytest.raises(ContractError, match=message):
        validate(df, FILM_CONTRACT)


def test_validates_stores_and_loads_with_custom_contract(spark, root):
    contract = Contract.from_json(
        '[{"name": "share", "dtype": "double", "ge": 0}, {"name": "seen", "dtype": "boolean"},'
        ' {"name": "text", "nullable": true, "max_length": 3}]'
    )
    invalid_rows = [(float("nan"), None, "long"), (-0.5, True, None)]
    assert failures(spark.createDataFrame(invalid_rows, contract.schema), contract) == [
        ("share", "not_null", 1),
        ("share", "range", 1),
        ("seen", "not_null", 1),
        ("text", "length", 1),
    ]
    valid_rows = [(1e-7, False, None), (0.1 + 0.2, True, ""), (0.0, True, " abc ")]
    store = SubmissionStore(spark, root, contract)
    table = FilmTable(spark, root, contract)
    store.submit(spark.createDataFrame(valid_rows, contract.schema), "shares")
    table.load_published(store)
    assert_rows(table.read().select(*contract.names), valid_rows)


def test_publishing_preserves_null_in_single_column_row(spark, root):
    contract = Contract([Field("text", nullable=True)])
    rows = [(None,), ("",), ("x",)]
    store = SubmissionStore(spark, root, contract)
    table = FilmTable(spark, root, contract)
    store.submit(spark.createDataFrame(rows, contract.schema), "texts")
    table.load_published(store)
    assert_rows(table.read().select("text"), rows)


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Field("a", "date"),
        lambda: Field("a", ge=0),
        lambda: Field("a", "bigint", max_length=3),
        lambda: Contract([]),
        lambda: Contract([Field("a"), Field("a")]),
        lambda: Contract([Field("row_no")]),
    ],
)
def test_rejects_invalid_contract_definitions(declare):
    with pytest.raises(ValueError):
        declare()


def test_only_accepted_submissions_update_a_partition(spark, root):
    store = SubmissionStore(spark, root, FILM_CONTRACT)
    table = FilmTable(spark, root)
    first_id = store.submit(films(spark, [7, 8, 10]), KEY)
    published_files = read_stored_files(f"{root}/files")
    with pytest.raises(ContractError):
        store.submit(films(spark, [11]), KEY)
    with pytest.raises(UnsafeKeyError):
        store.submit(films(spark, [1]), "../films.csv")
    assert read_stored_files(f"{root}/files") == published_files
    assert_rows(store.verdicts().select("failed_rule"), [(None,), ("range",), ("key",)])

    table.load_published(store)
    assert_rows(
        table.read(),
        [
            (KEY, first_id, name, ACTOR, rating)
            for name, rating in zip(NAMES, [7, 8, 10], strict=True)
        ],
    )
    second_id = store.submit(films(spark, []), KEY)
    table.load_published(store)
    assert table.read().isEmpty()
    catalog_df = store.catalog().select(
        "partition_key", "n_versions", "submission_id", "n_rows"
    )
    assert_rows(catalog_df, [(KEY, 2, second_id, 0)])


def test_submissions_are_stored_as_plain_csv_with_original_columns(
    spark, make_data, root
):
    rows = [
        (f'"{n}",\nx', " a", str(n), [("notes", f"note {n}")] if n else None)
        for n in range(5)
    ]
    columns = [("notes", "string"), *FILM_COLUMNS[::-1]]
    submissions = [
        {"filename": "år 100%.csv", "frame_columns": columns, "rows": rows},
        {"filename": "none.csv", "rows": []},
        {"filename": "rejected.csv", "rows": [("n", "a", "11")]},
    ]
    store = SubmissionStore(spark, root, FILM_CONTRACT, rows_per_file=2)
    store.admit(
        read_submissions(spark, make_data(**make_submission_tables(*submissions)))
    )

    files_dir = Path(root, "files")
    assert sorted(folder.name for folder in files_dir.iterdir()) == [
        "none.csv",
        "år 100%.csv",
    ]
    assert (
        files_dir / "none.csv/2-00000.csv"
    ).read_text() == "name,lead_actor,rating\n"
    stored_rows = []
    for part in range(3):
        with (files_dir / f"år 100%.csv/1-{part:05d}.csv").open(
            newline="", encoding="utf-8"
        ) as file:
            header, *records = csv.reader(file)
        assert header == ["notes", "rating", "lead_actor", "name"]
        stored_rows += records
    assert stored_rows == [
        [f"note {n}" if n else "", str(n), " a", f'"{n}",\nx'] for n in range(5)
    ]


def test_stores_columns_not_in_contract(spark, make_data, root):
    data_dir = make_data(
        **make_submission_tables({"filename": "a", "rows": [("n", "actor", "5")]})
    )
    SubmissionStore(spark, root, Contract([Field("name")])).admit(
        read_submissions(spark, data_dir)
    )
    assert (
        Path(root, "files/a/1-00000.csv").read_text()
        == "name,lead_actor,rating\nn,actor,5\n"
    )


def test_concurrent_submissions_are_all_committed(spark, root):
    def submit(key: str) -> None:
        SubmissionStore(spark, root, FILM_CONTRACT).submit(films(spark, [1, 2]), key)

    run_concurrently(spark, *(partial(submit, key) for key in "abc"))
    store = SubmissionStore(spark, root, FILM_CONTRACT)
    store.compact()
    assert len(store.ledger.commits()) == 1
    assert_rows(
        store.catalog().select("partition_key", "n_rows"), [(key, 2) for key in "abc"]
    )


@pytest.mark.parametrize("table", ["ledger", "films/catalog"])
def test_load_resumes_after_crash_without_data_loss_or_duplicates(
    spark, odd_dir, root, table
):
    with crash_before_commit(table):
        submit_and_load(spark, odd_dir, root=root)
    assert FilmTable(spark, root).read().isEmpty()
    assert SubmissionStore(spark, root, FILM_CONTRACT).catalog().isEmpty() == (
        table == "ledger"
    )
    resumed_df = submit_and_load(spark, odd_dir, root=root)
    assert_matches_sql(resumed_df, publishing_sql.SUBMIT_AND_LOAD, odd_dir)


def test_repeated_partition_reload_writes_nothing(spark, odd_dir, root):
    first_run_rows = partition_reload(spark, odd_dir, root=root).collect()
    stored_files = read_stored_files(root)
    assert_rows(partition_reload(spark, odd_dir, root=root), first_run_rows)
    assert read_stored_files(root) == stored_files


def test_partition_registration_is_idempotent(spark, odd_dir, root):
    first_run_rows = partition_catalog(spark, odd_dir, root=root).collect()
    assert_rows(partition_catalog(spark, odd_dir, root=root), first_run_rows)


def test_films_as_of_future_timestamp_matches_current_table(spark, odd_dir):
    snapshot_df = films_as_of(spark, odd_dir, moment="2100-01-01 00:00:00")
    assert_matches_sql(snapshot_df, publishing_sql.SUBMIT_AND_LOAD, odd_dir)


def test_expiry_prunes_staged_rows_atomically_and_is_idempotent(spark, odd_dir, root):
    input_files = read_stored_files(odd_dir)
    states_df = expire_submissions(spark, odd_dir, root=root)
    n_remaining = states_df.agg(F.sum("n_rows_left")).first()[0]
    assert spark.read.parquet(f"{root}/staged_rows/data/*").count() == n_remaining > 0

    staging_journal = Journal(spark, f"{root}/staged_rows", SCHEMAS["submission_rows"])
    with pytest.raises(Exception, match="made to fail"):
        prune_staged_rows(staging_journal, failing(states_df))
    assert staging_journal.read().count() == n_remaining
    stored_files = read_stored_files(root)
    for _ in range(2):
        assert_rows(expire_submissions(spark, odd_dir, root=root), states_df.collect())
    assert (
        read_stored_files(root) == stored_files
        and read_stored_files(odd_dir) == input_files
    )


def test_expiry_resumes_from_crash_after_staging_and_reports_leftover_folders(
    spark, odd_dir, root
):
    with crash_after_commit("staged_rows"):
        expire_submissions(spark, odd_dir, root=root)
    (first_staged_dir,) = Path(root, "staged_rows/data").iterdir()
    resumed_df = expire_submissions(spark, odd_dir, root=root)
    assert_matches_sql(resumed_df, publishing_sql.EXPIRE_SUBMISSIONS, odd_dir)
    assert len(list(first_staged_dir.parent.iterdir())) == 2
    assert_rows(
        TableStore(spark, root).read("leftover_folders"), [(str(first_staged_dir),)]
    )


def test_quarantine_preserves_raw_values(spark, make_data, root):
    rows = [("n", "a", "7.0"), ("n", "a", "8/10", [("notes", "why not")])]
    salvage_rejected_rows(
        spark,
        make_data(**make_submission_tables({"filename": "f", "rows": rows})),
        root=root,
    )
    store = TableStore(spark, root)
    assert_rows(store.read("salvaged_rows").select("row_no", "rating"), [(0, 7)])
    quarantined_df = store.read(("quarantine", "rows")).select(
        "rating_cell", "other_cells.cell", "verdict"
    )
    assert_rows(quarantined_df, [("8/10", ["why not"], "not_whole")])
    assert not FilmTable(spark, root).exists()


def test_contract_can_require_previously_extra_column(spark, make_data):
    with_year = {
        "filename": "dated",
        "frame_columns": [*FILM_COLUMNS, ("year", "int32")],
        "rows": [
            ("n", "a", "1", [("year", "1850")]),
            ("n", "a", "1", [("year", "1999")]),
        ],
    }
    data_dir = make_data(
        **make_submission_tables(
            with_year, {"filename": "undated", "rows": [("n", "a", "1")]}
        )
    )
    contract = Contract([Field("year", "bigint", ge=1888)])
    report_df = (
        check_report(spark, data_dir, contract=contract)
        .where("not passed")
        .drop("passed")
    )
    assert_rows(report_df, [(1, "year", "range", 1), (2, "year", "present", 1)])
    impact_df = contract_change_impact(spark, data_dir, proposed=contract)
    assert_rows(
        impact_df.select("partition_key", "n_failing"), [("dated", 1), ("undated", 1)]
    )


@pytest.mark.parametrize(
    "field", [Field("rating", "double"), Field("year", nullable=True)]
)
def test_contract_change_impact_includes_new_columns_and_type_changes(
    spark, make_data, field
):
    data_dir = make_data(
        **make_submission_tables({"filename": "a", "rows": [("n", "a", "1")]})
    )
    impact_df = contract_change_impact(spark, data_dir, proposed=Contract([field]))
    assert_rows(impact_df.select("n_failing", "still_accepted"), [(0, False)])
    assert (
        not check_report(spark, data_dir, contract=Contract([field]))
        .where("not passed")
        .isEmpty()
    )
