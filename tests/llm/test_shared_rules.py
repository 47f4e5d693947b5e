"""Tests that all operators and stages handle empty input, edge-case rows and column conflicts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.corpus import repartition_if_small
from quayside.llm.decontamination import find_contamination
from quayside.llm.line_dedup import remove_repeated_lines
from quayside.llm.packing import tokenize_into_pieces, pack_pieces
from quayside.llm.quality import judge_quality
from quayside.llm.sharding import assign_shards
from quayside.llm.simhash import group_near_duplicates
from quayside.llm.substring_dedup import remove_repeated_substrings
from quayside.llm.token_counts import count_tokens
from quayside.llm.token_files import read_token_files, write_token_files
from quayside.llm.url_filter import apply_url_rules, build_rule_table
from quayside.storage.scratch import resolve_storage_root
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
)

# Names of intermediate columns, and names that need quoting or differ from others only in case.
CONFLICTING_COLUMNS = [
    "doc",
    "digest",
    "spans",
    "first",
    "size",
    "row_id",
    "carried_0",
    "a.b`c",
    "Doc_ID",
]
RESULT_COLUMNS = [
    "kept",
    "n_tokens",
    "removed_spans",
    "contaminated",
    "fingerprint",
    "shard",
    "rule",
]


def through_files(docs):
    output_dir = resolve_storage_root(docs.sparkSession, None)
    write_token_files(
        docs, output_dir, get_tokenizer_path("word_bpe_49k.json"), 1, block_ids=64
    )
    return read_token_files(docs.sparkSession, output_dir)


def as_pages(docs):
    spark = docs.sparkSession
    links_df = spark.createDataFrame([], "url string, target string")
    return apply_url_rules(
        docs.withColumn("url", F.col("text")), build_rule_table(spark, {}), links_df
    )


def against_an_item(docs):
    return find_contamination(
        docs, docs.sparkSession.sql("SELECT 1 item_id, 'one' text")
    )


OPERATORS = {
    "shards": lambda docs: assign_shards(
        docs.withColumn("n", F.length("text")), 3, size="n", group="text"
    ),
    "substrings": remove_repeated_substrings,
    "urls": as_pages,
    "contamination": against_an_item,
    "counts": lambda docs: count_tokens(
        docs, get_tokenizer_path("piece_bpe_32k.model"), chunk_chars=99
    ),
    "simhash": group_near_duplicates,
    "lines": remove_repeated_lines,
    "quality": judge_quality,
    "packing": lambda docs: pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path("byte_bpe_50k.json"), 2048, 0),
        2048,
    ),
    "files": through_files,
}


@pytest.fixture(scope="module")
def awkward(spark):
    text_a = generate_text(1, 90)
    text_b = generate_text(2, 90)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text_a),
        (20, text_a),
        (20, text_b),
        (None, text_a),
        (None, None),
    ]
    extra_columns = [
        F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS + RESULT_COLUMNS
    ]
    return documents(spark, rows).select("*", *extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_input_columns(awkward, name):
    result_df = OPERATORS[name](awkward)
    rows = result_df.collect()
    assert len(rows) == awkward.count() and len(set(result_df.columns)) == len(
        result_df.columns
    )
    if name not in ("packing", "files"):
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []


def test_repartitions_only_small_tables(spark):
    small_df, large_df = (
        spark.range(n_rows, numPartitions=1) for n_rows in (100, 10**9)
    )
    partition_ids = (
        repartition_if_small(small_df).select(F.spark_partition_id()).collect()
    )
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    assert repartition_if_small(large_df) is large_df


@pytest.mark.parametrize(("place", "n_rows"), list(enumerate([4, 13, 7, 13, 13])))
def test_each_stage_runs_in_isolation(spark, data_dir, awkward, place, n_rows):
    _, stage = corpus_pipeline.STAGES[place]
    result_df = stage(spark, awkward, data_dir)
    rows = result_df.collect()
    assert len(rows) == n_rows
    if stage is not corpus_pipeline.pack_sequences:
        assert result_df.dtypes == awkward.dtypes
        assert {
            row[column]
            for row in rows
            for column in CONFLICTING_COLUMNS + RESULT_COLUMNS
        } == {"mine"}
    assert stage(spark, awkward.limit(0), data_dir).collect() == []
