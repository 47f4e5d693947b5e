"""Near-duplicate document detection using SimHash over word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import KEY, Corpus, repartition_if_small, materialize_step
from quayside.llm.covering_lsh import link_close_fingerprints
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_skewed

_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is one shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    max_bucket: int = 2048,
) -> DataFrame:
    """Add each document's ``fingerprint``, as 16 hex digits, and its ``component_id``.

    Documents are linked if the Hamming distance of their fingerprints is at most ``max_distance``.
    All links are found regardless of ``max_bucket``. ``component_id`` is the minimum ``doc_id`` in
    the connected component, and is null only if all of its IDs are null. Texts that are null or
    have no words share fingerprint 0. See ``quayside.llm.corpus`` for how ties, duplicate rows
    and other columns are handled.
    """
    corpus = Corpus(docs)
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, max_bucket)
    return corpus.restore(
        corpus.rows.join(members, KEY),
        fingerprint=F.lower(F.lpad(F.hex("fingerprint"), 16, "0")),
        component_id="leader.doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    max_bucket: int = 2048,
) -> DataFrame:
    """Keep one row, the first document, from each group found by ``group_near_duplicates``."""
    corpus = Corpus(docs)
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, max_bucket)
    leaders = members.where("doc = leader.doc AND digest = leader.digest")
    return corpus.restore(
        corpus.rows.dropDuplicates(KEY).join(leaders.select(*KEY), KEY)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return one row per document with its ``fingerprint`` and its group's ``leader``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    compute_fingerprint = partial(simhash, shingle_words=shingle_words)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = np.fromiter(
            (compute_fingerprint(text.as_py()) for text in texts), np.uint64
        )
        return pa.array(values.view(np.int64))

    corpus = Corpus(repartition_if_small(docs))
    texts = corpus.rows.select(*KEY, corpus["doc_id"], corpus.text.cast("binary"))
    fingerprinted = materialize_step(
        texts.toDF(*KEY, "doc_id", "text")
        .select(*KEY, "doc_id", fingerprint_udf("text").alias("fingerprint"))
        .distinct()
    )
    # Deduplicate by fingerprint so that the number of copies does not affect the LSH search.
    first_doc = F.min(F.struct(*KEY, "doc_id")).alias("first")
    unique_fingerprints = materialize_step(
        fingerprinted.groupBy("fingerprint").agg(first_doc)
    )
    edges = link_close_fingerprints(unique_fingerprints, max_distance, max_bucket)
    components = connected_components(edges).toDF("fingerprint", "component")
    linked = materialize_step(unique_fingerprints.join(components, "fingerprint"))
    component_leaders = linked.groupBy("component").agg(F.min("first").alias("least"))
    linked_leaders = join_skewed(linked.drop("first"), component_leaders, "component")
    leaders = unique_fingerprints.join(linked_leaders, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("leader")
    )
    return materialize_step(
        join_skewed(fingerprinted.drop("doc_id"), leaders, "fingerprint")
    )
