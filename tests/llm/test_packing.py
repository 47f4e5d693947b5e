"""Test sequence packing against exhaustive search, per-piece best fit and direct tokenization."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.errors import QuaysideError
from quayside.llm.jobs import packed_pieces
from quayside.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from quayside.llm.packing_plan import best_fit_decreasing, fix_dominant_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
)


def brute_force_min_sequences(lengths, capacity):
    @cache
    def search(pieces, free_capacities):
        if not pieces:
            return len(free_capacities)
        candidates = [
            (*free_capacities[:index], free - pieces[0], *free_capacities[index + 1 :])
            for index, free in enumerate((*free_capacities, capacity))
            if free >= pieces[0]
        ]
        return min(
            search(pieces[1:], tuple(sorted(candidate))) for candidate in candidates
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def expand_patterns(patterns):
    return sorted(
        sorted(p.lengths.elements()) for p in patterns for _ in range(p.n_sequences)
    )


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def collect_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(4, 18) | st.integers(1, 30), max_size=9))
def test_fixing_dominant_sets_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining = fix_dominant_sets(Counter(lengths), 30)
    sequences = expand_patterns(fixed_patterns)
    assert sum(map(Counter, sequences), remaining) == Counter(lengths)
    assert all(sum(pieces) <= 30 for pieces in sequences)
    assert len(sequences) + brute_force_min_sequences(
        remaining.elements(), 30
    ) == brute_force_min_sequences(lengths, 30)


def test_fixes_dominant_sets_of_one_two_and_three_pieces():
    fixed_patterns, remaining = fix_dominant_sets(
        {100: 10**12, 70: 2, 30: 2, 55: 1, 24: 1, 20: 1}, 100
    )
    actual = [
        (sorted(pattern.lengths.elements()), pattern.n_sequences)
        for pattern in fixed_patterns
    ]
    assert (
        actual == [([100], 10**12), ([30, 70], 2), ([20, 24, 55], 1)] and not remaining
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [free for free in free_capacities if free >= length]:
            free_capacities[free_capacities.index(min(candidates))] -= length
        else:
            free_capacities.append(20 - length)
    sequences = expand_patterns(best_fit_decreasing(Counter(lengths), 20))
    assert sorted(20 - sum(pieces) for pieces in sequences) == sorted(free_capacities)
    assert sum(map(Counter, sequences), Counter()) == Counter(lengths)


def test_packs_every_token_of_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " a" * 15),
        (21, " a" * 16),
        (22, generate_text(1, 9000)),
    ]
    rows += [(None, "no id"), (30, "twice"), (30, "twice"), (30, "same id")]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path("byte_bpe_50k.json"), 16, 0
    )
    packed_df = pack_pieces(pieces_df, 16)
    assert Counter(row[:5] for row in packed_df.collect()) == Counter(
        expected_pieces(rows, 16)
    )
    sequences = collect_contiguous_sequences(packed_df.collect(), 16)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(QuaysideError, match="2 piece"):
        pack_pieces(pieces_df, 8)


def test_job_padding_overhead_is_at_most_one_percent(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    pieces = expected_pieces(zip(table["doc_id"], table["text"], strict=True), 2048)
    packed_rows = packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert (
        len(collect_contiguous_sequences(packed_rows, 2048))
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )
