"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from datetime import timedelta
from pathlib import Path

import pytest

from quayside.cli import find_jobs
from quayside.plans.films import FILM_CONTRACT, FilmTable, read_submissions
from quayside.sources.csv_folder import CsvFolder
from quayside.sources.inputs import SCHEMAS, get_input_path, read_input
from quayside.storage.submissions import SubmissionStore
from quayside.streaming import drop_folder_sql, health_sql, people_sql, submissions_sql
from quayside.streaming.drop_folder import file_verdicts, start_film_files_stream
from quayside.streaming.people import (
    faulty_responses,
    stream_homeworlds,
    stream_people_upsert,
)
from quayside.streaming.runner import MAX_BATCH_BYTES_SETTING, replay_as_stream, start
from quayside.streaming.submissions import (
    SubmissionStream,
    rejections,
    start_film_loader,
    start_rejection_watch,
    start_store_sync_stream,
    stream_verdict_counts,
)
from tests.builders import (
    START_TIME,
    page,
    make_response,
    crash_after_commit,
    crash_before_commit,
    read_stored_files,
    make_submission_tables,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture
def deliver(spark, make_data, tmp_path, root):
    """Stage submissions; the resulting callable sends notices by ID and waits for the stream."""

    def stage_submissions(start_stream, *submissions):
        stored_submissions = read_submissions(
            spark, make_data(**make_submission_tables(*submissions))
        )
        notices_dir = str(tmp_path / "inbox")

        def process_notices(*submission_ids: int) -> None:
            notices_df = stored_submissions.notices
            notices_df.where(notices_df.submission_id.isin(*submission_ids)).write.mode(
                "append"
            ).parquet(notices_dir)
            stream_df = spark.readStream.schema(notices_df.schema).parquet(notices_dir)
            start_stream(
                SubmissionStream(stream_df, lambda: stored_submissions.rows), root
            ).awaitTermination()

        return process_notices

    return stage_submissions


@pytest.mark.parametrize(
    ("name", "table", "sql"),
    [
        ("stream_submissions", "films/catalog", submissions_sql.STREAM_SUBMISSIONS),
        (
            "stream_verdict_counts",
            "verdict_counts",
            submissions_sql.STREAM_VERDICT_COUNTS,
        ),
        (
            "stream_unfixed_rejections",
            "rejections",
            submissions_sql.STREAM_UNFIXED_REJECTIONS,
        ),
        ("stream_film_files", "films/catalog", drop_folder_sql.STREAM_FILM_FILES),
        ("stream_people_upsert", "newest_people", people_sql.STREAM_PEOPLE_UPSERT),
        ("stream_homeworlds", "homeworld_versions", people_sql.STREAM_HOMEWORLDS),
        ("stream_fetch_errors", "fetch_errors", health_sql.STREAM_FETCH_ERRORS),
    ],
    ids=lambda value: value if value.startswith("stream_") else "",
)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, odd_dir, root, name, table, sql
):
    job = find_jobs()[name]
    with crash_after_commit(table):
        job(spark, odd_dir, root=root)
    with crash_before_commit(table):
        job(spark, odd_dir, root=root)
    assert_matches_sql(job(spark, odd_dir, root=root), sql, odd_dir)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("stream_submissions", submissions_sql.STREAM_SUBMISSIONS),
        ("stream_verdict_counts", submissions_sql.STREAM_VERDICT_COUNTS),
        ("stream_unfixed_rejections", submissions_sql.STREAM_UNFIXED_REJECTIONS),
        ("stream_people_upsert", people_sql.STREAM_PEOPLE_UPSERT),
        ("stream_homeworlds", people_sql.STREAM_HOMEWORLDS),
        ("stream_fetch_errors", health_sql.STREAM_FETCH_ERRORS),
    ],
    ids=lambda value: value if value.startswith("stream_") else "",
)
def test_second_run_ingests_new_input_rows(spark, make_data, odd_dir, root, name, sql):
    tables = generate_edge_case_tables()
    partial_tables = {
        table: tables[table][::2]
        for table in ("api_responses", "raw_people", "submissions")
    }
    job = find_jobs()[name]
    job(spark, make_data(**tables | partial_tables), root=root, batches=1)
    assert_matches_sql(job(spark, odd_dir, root=root, batches=1), sql, odd_dir)


def test_stream_deduplicates_across_batches(spark, make_data, root):
    people = [
        {"url": url, "edited": edited} for url, edited in ("a1", "b2", "c3", "a1")
    ]
    versions_df = stream_homeworlds(
        spark, make_data(raw_people=people), root=root, batches=4
    )
    assert_rows(versions_df.select("person_url"), [("a",), ("b",), ("c",)])
    assert Path(root, "homeworld_versions/checkpoint/commits/3").exists()


def test_max_batch_bytes_overrides_requested_batch_count(spark, root, configure):
    configure({MAX_BATCH_BYTES_SETTING: 1})
    batch_sizes = []
    stream_df = replay_as_stream(
        spark.range(40, numPartitions=4), ["id"], root, "numbers", 1
    )
    query = start(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    assert batch_sizes == [10] * 4


def test_backfill_delivers_several_batches_in_order(spark, root):
    batches = []

    def collect_batch(batch_df, label):
        batches.append(sorted(row.id for row in batch_df.collect()))

    stream_df = replay_as_stream(
        spark.range(90).repartition(6), ["id"], root, "numbers", 3, order=["id"]
    )
    start(stream_df, collect_batch, f"{root}/checkpoint").awaitTermination()
    assert len(batches) == 3
    assert [row_id for batch in batches for row_id in batch] == list(range(90))


def test_batch_labels_are_unique_across_streams(spark, root):
    labels = []
    stream_df = replay_as_stream(spark.range(3), ["id"], root, "numbers", 1)
    for checkpoint in ("first", "second"):
        query = start(
            stream_df, lambda _, label: labels.append(label), f"{root}/{checkpoint}"
        )
        query.awaitTermination()
    assert len(set(labels)) == 2


def test_late_notice_for_older_submission_is_ignored(spark, deliver, root):
    process_notices = deliver(
        start_film_loader,
        {"filename": "a", "rows": [("old", "x", "1")]},
        {"filename": "a", "rows": [("new", "x", "2")]},
        {"filename": "b", "rows": [("other", "x", "3")]},
        {"filename": "a", "rows": [("rejected", "x", "11")]},
        {"filename": "a", "rows": []},
    )
    process_notices(2, 3)
    files_before = read_stored_files(f"{root}/films/loads")
    process_notices(1, 4)
    assert read_stored_files(f"{root}/films/loads") == files_before
    assert_rows(FilmTable(spark, root).read().select("name"), [("new",), ("other",)])
    process_notices(5)
    assert_rows(FilmTable(spark, root).read().select("name"), [("other",)])


@pytest.fixture
def hand_in(spark, make_data, tmp_path):
    """Return a callable that appends submission 1 or 2 to an input directory: rows, then notice."""
    submissions = [
        {"filename": "a", "rows": [(name, "x", "1")]} for name in ("first", "second")
    ]
    source_dir = make_data(**make_submission_tables(*submissions))
    input_dir = str(tmp_path / "growing")

    def append_submission(submission_id: int) -> str:
        for name in ("submission_rows", "submissions"):
            submission_df = read_input(spark, source_dir, name).where(
                f"submission_id = {submission_id}"
            )
            submission_df.write.mode("append").parquet(get_input_path(input_dir, name))
        return input_dir

    return append_submission


def test_running_stream_reads_rows_written_after_startup(spark, hand_in, root):
    input_dir = hand_in(1)
    reader = spark.readStream.schema(SCHEMAS["submissions"])
    notices_df = reader.parquet(get_input_path(input_dir, "submissions"))
    submission_stream = SubmissionStream(
        notices_df, lambda: read_input(spark, input_dir, "submission_rows")
    )
    query = start_film_loader(submission_stream, root, every="100 milliseconds")
    try:
        query.processAllAvailable()
        hand_in(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(FilmTable(spark, root).read().select("name"), [("second",)])


def test_watch_mode_ingests_only_new_files(spark, hand_in, root):
    for n_submissions in (1, 2):
        counts_df = stream_verdict_counts(
            spark, hand_in(n_submissions), root=root, watch=True
        )
        assert_rows(
            counts_df.drop("submitted_day"),
            [("accepted", n_submissions, n_submissions)],
        )


def test_late_arriving_correction_resolves_overdue_alert(spark, deliver, root):
    def read_statuses() -> list[str]:
        return [row.status for row in rejections(spark, root).read().collect()]

    day = timedelta(days=1)
    process_notices = deliver(
        start_rejection_watch,
        {"filename": "a", "submitted_at": START_TIME, "rows": [("n", "x", "11")]},
        {"filename": "a", "submitted_at": START_TIME + day, "rows": []},
        {"filename": "b", "submitted_at": START_TIME + 2 * day, "rows": []},
    )
    process_notices(1)
    assert read_statuses() == ["waiting"]
    process_notices(3)
    process_notices()
    assert read_statuses() == ["overdue"]
    process_notices(2)
    assert read_statuses() == ["mended"]


def test_store_sync_stream_loads_new_submissions(spark, root):
    store = SubmissionStore(spark, root, FILM_CONTRACT)
    rows = [("Inception", "Leonardo DiCaprio", 8), ("The Matrix", "Keanu Reeves", 9)]
    query = start_store_sync_stream(store, every="100 milliseconds")
    try:
        for submitted_rows in (rows[:1], rows):
            store.submit(
                spark.createDataFrame(submitted_rows, FILM_CONTRACT.schema), "films.csv"
            )
            query.processAllAvailable()
            assert_rows(
                FilmTable(spark, root).read().select(*FILM_CONTRACT.names),
                submitted_rows,
            )
    finally:
        query.stop()


def test_invalid_files_are_recorded_with_rejection_reason(spark, tmp_path, root):
    # The malformed files are synthetic test data.
    header = "name,lead_actor,rating\n"
    file_batches = [
        {"sound": header + "n,a,1\n", "empty": "", "ragged": header + "n,a,1\nn,a\n"},
        {
            "gap": header + "n,,1\n",
            "high": header + "n,a,11\n",
            "large": header + "m,a,2\n" * 20,
        },
    ]
    folder = CsvFolder(spark, str(tmp_path / "drop"), split_above=100)
    folder.location.make_folder()
    for files in file_batches:
        for name, text in files.items():
            Path(folder.location.path, name).write_text(text)
        start_film_files_stream(folder, root).awaitTermination()
    assert dict(
        file_verdicts(spark, root).read().select("filename", "reason").collect()
    ) == {
        "sound": None,
        "large": None,
        "empty": "absent_column",
        "ragged": "ragged_record",
        "gap": "missing_value",
        "high": "bad_value",
    }
    counts_df = FilmTable(spark, root).row_counts().select("partition_key", "n_rows")
    assert_rows(counts_df, [("sound", 1), ("large", 20)])


def test_failed_responses_and_skipped_records_are_reported(spark, make_data, root):
    responses = [
        make_response(1, "people/1", page([{"url": "a", "edited": "1"}])),
        make_response(2, "people/2", page([{"url": "b"}, {"edited": "1"}])),
        make_response(3, "people/3", None, 500),
        make_response(4, "planets/1", None, 500),
    ]
    people_df = stream_people_upsert(
        spark, make_data(api_responses=responses), root=root, batches=1
    )
    assert_rows(people_df.select("url"), [("a",)])
    assert_rows(
        faulty_responses(spark, root).read(),
        [(2, "people/2", "ok", 2), (3, "people/3", "http_error", None)],
    )
