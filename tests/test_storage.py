"""Round-trip and atomicity tests for named tables, CSV exports, journals and keyed tables."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import NotStoredError, QuaysideError, UnsafeKeyError
from quayside.storage.journal import Journal, UpsertTable
from quayside.storage.keyed import KeyedTable
from quayside.storage.locations import Location, OwnLocation
from quayside.storage.scratch import materialize, get_checkpoint_folder
from quayside.storage.tables import CsvStore, TableStore
from tests.builders import failing, read_stored_files
from tests.comparison import assert_rows
from tests.odd_tables import TEXTS

SPECIAL_CHAR_TEXT = st.text('a ,"\\\r\n\t\0#﻿')


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_from_itself(spark, root):
    store = TableStore(spark, root)
    name = ("landing", "people")
    store.write(name, spark.range(5))
    store.write(name, store.read(name).where("id > 2"))
    parquet_df = spark.read.parquet(f"{root}/landing/people.parquet")
    assert ids(store.read(name)) == ids(parquet_df) == [3, 4]
    (backup_path,) = Path(root, "landing/_replaced/people.parquet").iterdir()
    assert ids(spark.read.parquet(str(backup_path))) == [0, 1, 2, 3, 4]


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, root):
    store = TableStore(spark, root)
    store.write("numbers", spark.range(2))
    files_before = read_stored_files(root)
    with pytest.raises(Exception, match="made to fail"):
        store.write("numbers", spark.range(9).union(failing(spark.range(1))))
    assert read_stored_files(root) == files_before


def test_table_is_readable_after_crash_between_renames(spark, root, monkeypatch):
    def fail_move(source, target):
        raise OSError("made to fail")

    store = TableStore(spark, root)
    store.write("numbers", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OwnLocation, "move_to", fail_move)
        store.write("numbers", spark.range(9))
    assert store.exists("numbers")
    assert ids(store.write("numbers", store.read("numbers"))) == [0, 1]


@pytest.mark.parametrize(
    "key", ["", "..", "../x", "a/b", "a\\b", "_a", ".a", "a*", "a[0]", "{a}"]
)
def test_unsafe_names_are_rejected_before_writing(spark, root, key):
    for store in (TableStore(spark, root), CsvStore(spark, root)):
        with pytest.raises(UnsafeKeyError):
            store.write(key, spark.range(1))
    assert not Path(root).exists()


def test_reading_unknown_table_raises(spark, root):
    with pytest.raises(NotStoredError):
        TableStore(spark, root).read("nothing")


def test_csv_is_read_by_header_name_and_fully_overwritten(spark, root):
    store = CsvStore(spark, root, rows_per_file=3)
    df = spark.createDataFrame(
        list(enumerate([None, *TEXTS])), "id bigint, text string"
    )
    store.write("export.csv", df.withColumn("id", -F.col("id")))
    store.write("export.csv", df)
    reordered_df = df.select("text", "id")
    assert_rows(store.read("export.csv", reordered_df.schema), reordered_df.collect())
    part_files = list(Path(root, "export.csv").glob("*.csv"))
    assert len(part_files) > 8 and all(
        path.read_bytes().startswith(b"id,text\n") for path in part_files
    )
    with pytest.raises(NotStoredError, match="other"):
        store.read("export.csv", StructType.fromDDL("other string"))


def test_csv_round_trips_typed_values_and_empty_tables(spark, root):
    timestamp = datetime(2025, 1, 2, 3, 4, 5, 678901)
    df = spark.createDataFrame(
        [
            (0.1 + 0.2, True, date(2025, 1, 2), timestamp, timestamp, Decimal("1.50")),
            (None,) * 6,
        ],
        "a double, b boolean, c date, d timestamp, e timestamp_ntz, f decimal(5, 2)",
    )
    store = CsvStore(spark, root)
    for input_df in (df, df.limit(0)):
        store.write("typed", input_df)
        assert_rows(store.read("typed", df.schema), input_df.collect())
    with pytest.raises(Exception, match="one column"):
        store.write("lone", df.select("a"))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | SPECIAL_CHAR_TEXT | st.text(), min_size=150, max_size=150))
def test_csv_round_trips_arbitrary_text(spark, texts):
    df = spark.createDataFrame(
        list(zip(texts, texts[::-1], strict=True)), "a string, b string"
    )
    store = CsvStore(spark)
    store.write("texts", df)
    assert_rows(store.read("texts", df.schema), df.collect())


def test_journal_reads_only_committed_data(spark, root):
    journal = Journal(spark, root, "id bigint")
    assert ids(journal.read()) == []
    journal.append(spark.range(2))
    snapshot_df = journal.read()
    with pytest.raises(Exception, match="made to fail"):
        journal.rewrite(failing(spark.range(9)))
    journal.append(spark.range(5, 6))
    assert (ids(snapshot_df), ids(journal.read())) == ([0, 1], [0, 1, 5])


def test_vacuum_deletes_only_files_from_current_run(spark, root):
    Journal(spark, root, "id bigint").append(spark.range(2))
    previous_run_files = read_stored_files(root)
    journal = Journal(spark, root, "id bigint")
    journal.append(spark.range(2, 4))
    journal.rewrite(journal.read().where("id % 2 = 1"))
    (retained_path,) = journal.vacuum()
    assert ids(journal.read()) == [1, 3]
    assert ids(spark.read.parquet(retained_path)) == [0, 1]
    assert previous_run_files.items() <= read_stored_files(root).items()
    assert len(list(Path(root, "data").iterdir())) == 2


def test_upserts_keep_highest_version_across_compactions(spark, root):
    schema = "id int, version int, text string"
    table = UpsertTable(spark, root, schema, ["id"], ["version"], fold_every=2)
    for row in [
        (1, 5, "new"),
        (1, 4, "stale"),
        (2, 1, "first"),
        (2, 1, "tie"),
        (1, 3, "stale"),
    ]:
        table.merge(spark.createDataFrame([row], schema))
    assert_rows(table.read(), [(1, 5, "new"), (2, 1, "tie")])
    assert_rows(
        table.read(among=spark.createDataFrame([(2,)], "id int")), [(2, 1, "tie")]
    )


def test_batches_are_compacted_in_tiers(spark, root):
    def count_rows_per_commit() -> list[int]:
        return [journal.read([commit]).count() for commit in journal.commits()]

    journal = Journal(spark, root, "id bigint", fold_every=2)
    for i in range(7):
        journal.add_batch(spark.range(i, i + 1))
    assert count_rows_per_commit() == [4, 2, 1]
    journal.add_batch(spark.range(7, 8))
    assert count_rows_per_commit() == [8] and ids(journal.read()) == list(range(8))
    assert len(list(Path(root, "data").iterdir())) == 1 + 3


def test_compaction_after_rewrite_does_not_restore_overwritten_rows(spark, root):
    for _ in range(2):
        Journal(spark, root, "id bigint").append(spark.range(100, 101))
    journal = Journal(spark, root, "id bigint", fold_every=3)
    journal.append(spark.range(100, 101))
    journal.rewrite(spark.range(1))
    for i in (1, 2):
        journal.add_batch(spark.range(i, i + 1))
    journal.vacuum()
    assert ids(journal.read()) == [0, 1, 2]


def test_merge_with_last_batch_label_is_skipped_as_replay(spark, root):
    table = UpsertTable(spark, root, "id bigint", ["id"])
    table.merge(spark.range(1), "batch_0")
    table.merge(spark.range(9), "batch_0")
    assert ids(table.read()) == [0]


def test_keyed_table_overwrites_or_empties_only_specified_partitions(spark, root):
    def replace_partitions(
        ids_by_key: dict[str, list[int]], transform=lambda df: df
    ) -> None:
        rows = [(key, value) for key, values in ids_by_key.items() for value in values]
        table.replace(
            spark.createDataFrame(
                [(key,) for key in ids_by_key], "partition_key string"
            ),
            transform(spark.createDataFrame(rows, "partition_key string, id int")),
        )

    table = KeyedTable(
        spark, root, "partition_key string, id int", "partition_key string"
    )
    replace_partitions({"001": [1, 1], "1": [2], "emptied": [3]})
    initial_files = read_stored_files(root)
    with pytest.raises(Exception, match="made to fail"):
        replace_partitions({"001": [9]}, failing)
    replace_partitions({"1": [4, 5], "emptied": [], "new": [6]})

    for _ in range(2):
        assert_rows(
            table.read(), [("001", 1), ("001", 1), ("1", 4), ("1", 5), ("new", 6)]
        )
        assert_rows(
            table.row_counts(), [("001", 2), ("1", 2), ("emptied", 0), ("new", 1)]
        )
        assert (ids(table.read_key("001")), ids(table.read_key("emptied"))) == (
            [1, 1],
            [],
        )
        assert not {Path(f).name for f in table.read_key("1").inputFiles()} & {
            path.name for path in initial_files
        }
        assert initial_files.items() <= read_stored_files(root).items()
        table.compact()
    with pytest.raises(NotStoredError):
        table.read_key("unknown")


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    checkpoint_dir = Location(
        spark, get_checkpoint_folder(spark).path
    ).uri.removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_folder():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(QuaysideError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(configured_session).path == "hdfs:///shared"


def test_listing_preserves_special_characters_in_file_names(spark, tmp_path):
    folder, names = Location(spark, tmp_path), [
        "100%",
        "a b",
        "a,b",
        "line\nbreak",
        "x#y?z",
    ]
    assert folder.names() == (folder / "absent").names() == []
    for name in [*names, ".hidden"]:
        (tmp_path / name).touch()
    assert folder.names() == names
