"""Tests for chunked token counting against SentencePiece's count for the full text."""

import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from quayside.llm.jobs import token_counts
from quayside.llm.token_counts import count_tokens
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path("piece_bpe_32k.model")


def assert_token_counts(spark, model_path, texts, **chunk_options):
    encode = SentencePieceProcessor(model_file=model_path).encode
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), model_path, **chunk_options
    )
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)]
    assert_rows(counts_df.select("doc_id", "n_tokens"), expected)


@pytest.mark.parametrize(("chunk", "overlap"), [(37, 12), (5, 3)])
def test_counts_tokens_with_small_chunks_and_insufficient_overlap(
    spark, model, chunk, overlap
):
    rng = random.Random(0)
    fragments = [" ", "  ", "a", "the", "ing", "\n", "=", "𠜎", "𐀀", "é", "▁", "1"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            prefix + unit * 150
            for prefix in ("", "x")
            for unit in ("a", " ", "=", "ab", "𐀀")
        ),
        *("".join(rng.choices(fragments, k=n)) for n in range(0, 200, 2)),
        generate_text(1, 300),
    ]
    assert_token_counts(spark, model, texts, chunk_chars=chunk, overlap_chars=overlap)


def test_counts_tokens_in_very_long_text(spark, model):
    assert_token_counts(
        spark,
        model,
        [generate_text(1, 60_000), generate_text(2, 9000).replace(" ", "")],
    )


def test_job_matches_reference_tokenizer(spark, model, data_dir):
    encode = SentencePieceProcessor(model_file=model).encode
    expected = [
        (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 4096)
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        for n_tokens in [len(encode(row["text"]))]
    ]
    assert_rows(token_counts(spark, data_dir), expected)
