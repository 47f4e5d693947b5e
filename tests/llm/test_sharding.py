"""Tests for shard assignment against a brute-force search for optimal boundaries."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pyarrow.parquet as pq
import pytest

from quayside.llm import sharding
from quayside.llm.jobs import shard_documents
from quayside.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows


def place(spark, rows, n_shards):
    df = spark.createDataFrame(rows, "doc_id long, size long, kind string")
    return assign_shards(df, n_shards, size="size", group="kind")


def get_shard_sizes(sharded_rows) -> list[int]:
    rows_by_shard = defaultdict(list)
    for row in sharded_rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return [
        sum(row.size for row in rows_by_shard[shard]) for shard in sorted(rows_by_shard)
    ]


@pytest.mark.parametrize(("seed", "n_shards"), [(0, 1), (1, 3), (2, 5)])
def test_minimizes_max_shard_size(spark, monkeypatch, seed, n_shards):
    monkeypatch.setattr(sharding, "_MIN_PAGE_ROWS", 1)
    monkeypatch.setattr(sharding, "_PAGES_PER_READ", 3)
    rng = random.Random(seed)
    rows = [(n, rng.choice([1, 2, 7, 30, 55]), f"group {n % 17}") for n in range(40)]
    sharded_rows = place(spark, rows, n_shards).collect()

    offsets = [
        0,
        *accumulate(sum(row[1] for row in rows[group::17]) for group in range(17)),
    ]
    optimal_max_size = min(
        max(end - start for start, end in pairwise([0, *boundaries, offsets[-1]]))
        for boundaries in combinations_with_replacement(offsets, n_shards - 1)
    )
    assert max(get_shard_sizes(sharded_rows)) == optimal_max_size
    shard_ids = [
        row.shard
        for row in sorted(sharded_rows, key=lambda row: (row.doc_id % 17, row.doc_id))
    ]
    assert shard_ids == sorted(shard_ids)
    assert len({(row.kind, row.shard) for row in sharded_rows}) == 17


def test_balances_remaining_shards_when_one_group_is_skewed(spark):
    rows = [(n, 10, "hot" if n % 3 == 0 else str(n)) for n in range(42)]
    assert get_shard_sizes(place(spark, rows, 8).collect()) == [140] + [40] * 7


def test_handles_nulls_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None, 2, "late"),
        (1, None, None),
        (1, None, None),
        (2, 0, "b"),
        (3, -5, "b"),
    ]
    sharded_df = place(spark, rows, 5)
    expected = [(1, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1), (None, 2, 0)]
    assert_rows(sharded_df.select("doc_id", "shard", "slot"), expected)
    write_shards(sharded_df, str(tmp_path / "out"))
    assert pq.read_table(tmp_path / "out" / "shard=1")["doc_id"].to_pylist() == [2, 3]


def test_job_assigns_identical_texts_to_same_shard(spark, data_dir):
    input_rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in input_rows}
    sharded_rows = shard_documents(spark, data_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in sharded_rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in sharded_rows}) == len(
        set(texts.values())
    )
    shard_sizes = get_shard_sizes(sharded_rows)
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.1 * min(shard_sizes)
