"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from quayside.llm.covering_lsh import covering_masks, link_close_fingerprints
from quayside.llm.jobs import near_duplicate_groups
from quayside.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_minimums(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_simhash(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = find_component_minimums(fingerprints, edges)
    return [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_masks_cover_every_four_bit_difference():
    bit_flips = np.array(
        [*map(sum, combinations([1 << n for n in range(64)], 4))], np.uint64
    )
    masks = covering_masks(4)
    assert np.any([bit_flips & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert len(masks) == 31 and min(mask.bit_count() for mask in masks) >= 32


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 2048), (2, 6)])
def test_lsh_connected_components_match_brute_force(spark, radius, max_bucket):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = sorted(set(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    df = spark.createDataFrame([(node,) for node in nodes], "fingerprint long")
    edges = link_close_fingerprints(df, radius, max_bucket).distinct().collect()
    expected_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert find_component_minimums(nodes, edges) == find_component_minimums(
        nodes, expected_edges
    )


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_text(1, 70_000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "ONE",
                "a b c",
                "a b c d e",
                long_text,
                f"{long_text} more",
            ]
        )
    )
    grouped_df = group_near_duplicates(documents(spark, rows))
    assert_rows(
        grouped_df.select("doc_id", "fingerprint", "component_id"),
        brute_force_simhash(rows),
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    docs = documents(
        spark, [(None, a), (4, a), (4, a), (9, a), (4, b), (None, c), (None, c)]
    )
    assert_rows(drop_near_duplicates(docs).drop("source"), [(4, a), (4, b), (None, c)])


def test_job_matches_brute_force(spark, data_dir):
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_simhash(zip(columns["doc_id"], columns["text"], strict=True))
    assert_rows(near_duplicate_groups(spark, data_dir), expected)
