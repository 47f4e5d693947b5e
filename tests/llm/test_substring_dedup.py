"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.jobs import repeated_substrings
from quayside.llm.substring_dedup import _split_segments, remove_repeated_substrings
from quayside.llm.suffix_array import compute_lcp_array, suffix_array
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def brute_force_substring_dedup(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes


def results(df):
    return [
        ([*map(tuple, row.removed_spans)], row.kept_bytes)
        for row in sorted(df.collect())
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60), st.integers(1, 25)
)
def test_cyclic_suffix_and_lcp_arrays_match_brute_force(values, limit):
    data = np.array(values, np.uint8)
    suffix_order = suffix_array(data, limit)
    prefixes = [
        bytes(values * (limit + 1))[start : start + limit] for start in suffix_order
    ]
    assert sorted(suffix_order) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert compute_lcp_array(data[suffix_order - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(100, 2**17), (100, 400), (12, 2**17), (1, 9)]
)
def test_deduplication_matches_brute_force(spark, length, anchor_bytes):
    passage = generate_text(1, 60)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "q" * 101,
        "xyz" * 34,
        "0123456789" * 9000,
        passage[:150],
        passage[150:],
        passage,
        passage,
        generate_text(2, 30) * 3,
        *(
            f"{generate_text(n, 20)} {passage[: 60 + 3 * n]} {generate_text(-n, 20)}"
            for n in range(3, 30)
        ),
        *("".join(rng.choices("ab", k=300)) for _ in range(5)),
        f"{generate_text(40, 15_000)} {passage}",
    ]
    docs = documents(spark, enumerate(texts))
    deduped_df = remove_repeated_substrings(docs, length, max_anchor_bytes=anchor_bytes)
    assert results(deduped_df) == list(brute_force_substring_dedup(texts, length))


@pytest.mark.parametrize("period", [b"-", b"of the "])
def test_segment_count_does_not_grow_with_repetition_length(period):
    def split_periodic_text(n_periods):
        columns = {"doc": [9, 4], "digest": [0, 0], "start": [0, 50]}
        segments = pa.record_batch(columns | {"text": [period * n_periods] * 2})
        return pa.Table.from_batches(_split_segments(100, 31, [segments])).to_pydict()

    short = split_periodic_text(200)
    long = split_periodic_text(2000)
    assert long["text"] == short["text"] and len(set(long["text"])) == len(long["text"])
    assert set(long["doc"]) == {4} and min(long["start"]) == 50


def test_repetitions_with_skewed_anchors_match_brute_force(spark):
    # Synthetic texts: a repeated word pair surrounded by varying words.
    texts = [
        f"{generate_text(n % 7, 9)} {'of the ' * (60 - n)}{generate_text(n, 20)}" * 2
        for n in range(50)
    ]
    docs = documents(spark, reversed([*enumerate(texts)]))
    deduped_df = remove_repeated_substrings(docs, max_anchor_bytes=400)
    assert results(deduped_df) == list(brute_force_substring_dedup(texts, 100))


def test_drops_partial_utf8_character_from_text(spark):
    docs = documents(spark, [(1, "abcé"), (2, "-abcè!"), (3, None)])
    deduped_df = remove_repeated_substrings(docs, 4)
    expected = [("abcé", "abcé".encode()), ("-!", b"-\xa8!"), (None, b"")]
    assert_rows(deduped_df.select("text", "kept_bytes"), expected)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(1, 12_000)
    docs = documents(
        spark, [(None, text), (5, text), (5, text), (7, text), (7, text)]
    ).coalesce(1)
    deduped_df = remove_repeated_substrings(docs).select("doc_id", "text")
    assert_rows(deduped_df, [(None, ""), (5, text), (5, text), (7, ""), (7, "")])


def test_job_matches_brute_force(spark, data_dir):
    columns = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    reference_rows = zip(
        columns["doc_id"],
        columns["text"],
        brute_force_substring_dedup(columns["text"], 100),
        strict=True,
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in reference_rows
        for size in [len(text.encode())]
    ]
    assert_rows(repeated_substrings(spark, data_dir), expected)
