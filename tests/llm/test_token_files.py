"""Round-trip tests for the range coder and token files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from quayside.errors import QuaysideError
from quayside.llm.jobs import stored_tokens
from quayside.llm.range_coder import MAX_BLOCK_IDS, decode_blocks, encode_blocks
from quayside.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path("word_bpe_49k.json")


def expected_documents(rows, tokenizer_path):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


def bits_per_id(values, block_size=4096):
    ids = np.array(values, "<u4")
    blocks = encode_blocks(ids, block_size)
    assert np.array_equal(decode_blocks(blocks, block_size), ids)
    return 8 * sum(map(len, blocks)) / len(ids)


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 300_000), min_size=1),
    st.integers(1, 150),
)
def test_blocks_are_independent(values, block_ids):
    ids = np.array(values * 7, "<u4")
    blocks = encode_blocks(ids, block_ids)
    assert np.array_equal(decode_blocks(blocks, block_ids), ids)
    last_block_ids = ids[(len(blocks) - 1) * block_ids :]
    assert np.array_equal(decode_blocks(blocks[-1:], block_ids), last_block_ids)
    assert encode_blocks(last_block_ids, block_ids) == blocks[-1:]


def test_decoder_is_backward_compatible_with_v1_blocks():
    block = bytes.fromhex(
        "89311d9f 85e6e4ee 50000000 13000000"
        "780163606464640262464606bc00000187000b"
        "dd8d1700 53be39d1 4b76e6b4 796e4eb7 95072e8a 15c91ba6 4f24a0af 58ee6e5a bdaf3aa5 00000000"
    )
    assert decode_blocks([block], 80).tolist() == [n * n // 7 % 11 for n in range(80)]


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    # Order 0: only the ID frequencies are informative; their entropy is 0.62 bits.
    assert bits_per_id(rng.choice(4, 20_000, p=[0.9, 0.04, 0.03, 0.03])) < 1.2
    # Order 1: every second ID is determined by the previous one, cutting entropy from 7 bits to 3.
    assert bits_per_id((rng.integers(0, 64, (10_000, 1)) + [0, 64]).ravel()) < 5
    # Order 2: each ID is determined by the previous two, but not by the previous one alone.
    assert bits_per_id([0, 0, 1, 0, 2, 1, 1, 2, 2] * 2000) < 0.3


def test_compresses_max_size_block_of_unique_ids():
    assert (
        bits_per_id(np.random.default_rng(0).permutation(MAX_BLOCK_IDS), MAX_BLOCK_IDS)
        < 16
    )


def test_compresses_multiple_max_size_blocks():
    ids = np.random.default_rng(0).permutation(5 * MAX_BLOCK_IDS)
    assert bits_per_id(ids, MAX_BLOCK_IDS) < 20


def test_edge_case_rows_round_trip_in_order(spark, tokenizer, root):
    rows = [*enumerate(EDGE_CASE_TEXTS, -3), (20, generate_text(1, 40_000))]
    rows += [(30, "two"), (30, "two"), (None, "x")]
    docs = documents(spark, rows[::-1])
    manifest_df = write_token_files(docs, root, tokenizer, 1, block_ids=32, file_ids=10)
    assert manifest_df.count() > 1
    assert_rows(read_token_files(spark, root), expected_documents(rows, tokenizer))
    with pytest.raises(QuaysideError, match="already holds"):
        write_token_files(docs, root, tokenizer, 1)

    # Corrupt the file by flipping one bit to trigger a checksum failure.
    file_path = Path(root, manifest_df.first().path)
    *leading_bytes, last_byte = file_path.read_bytes()
    file_path.write_bytes(bytes([*leading_bytes, last_byte ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, root).collect()


def test_job_matches_reference_tokenizer(spark, tokenizer, data_dir):
    columns = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    rows = expected_documents(
        zip(columns["doc_id"], columns["text"], strict=True), tokenizer
    )
    assert_rows(
        stored_tokens(spark, data_dir), [(*row[:3], zlib.crc32(row[3])) for row in rows]
    )
