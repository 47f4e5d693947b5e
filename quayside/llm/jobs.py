"""Jobs that run each operator on a full table in a data directory, using production settings.

The results are reports: bytes and token ids returned by an operator are replaced with digests.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import Corpus
from quayside.llm.decontamination import find_contamination
from quayside.llm.inputs import read_table, get_tokenizer_path
from quayside.llm.line_dedup import remove_repeated_lines
from quayside.llm.packing import tokenize_into_pieces, pack_pieces
from quayside.llm.quality import METRIC_COLUMNS, judge_quality
from quayside.llm.sharding import assign_shards
from quayside.llm.simhash import group_near_duplicates
from quayside.llm.spans import total_length
from quayside.llm.substring_dedup import remove_repeated_substrings
from quayside.llm.token_counts import count_tokens
from quayside.llm.token_files import read_token_files, write_token_files
from quayside.llm.url_filter import (
    extract_declared_links,
    apply_url_rules,
    build_rule_table,
)
from quayside.storage.scratch import resolve_storage_root


def shard_documents(
    spark: SparkSession, data_dir: str, *, n_shards: int = 8
) -> DataFrame:
    """Assign documents to shards of similar byte size, keeping identical texts in the same shard.

    A document's size is its UTF-8 length plus one separator byte. Null text is treated as empty.
    ``grown_shard`` is null because size-based sharding gives no guarantees when a shard is added.
    """
    corpus = Corpus(read_table(spark, data_dir, "documents"))
    sized_docs = corpus.rows.select(
        corpus["doc_id"].alias("doc_id"),
        (F.octet_length(corpus.text).cast("long") + 1).alias("size"),
        F.crc32(corpus.text).alias("text_crc32"),
        F.unhex(F.sha2(corpus.text, 256)).alias("content"),
    )
    return assign_shards(sized_docs, n_shards, size="size", group="content").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, *, min_length: int = 100
) -> DataFrame:
    """Report each document's bytes removed by substring deduplication and a digest of the rest."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length
    )
    n_removed = total_length(F.col("removed_spans"))
    return deduplicated.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def filter_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Mapping[str, str] = MappingProxyType({}),
    redirects: str | None = None,
) -> DataFrame:
    """Allow or block each page by applying the rules to its URL and its alias URLs.

    Aliases come from the pages' own HTML, and from a Parquet table of ``redirects`` if given.
    """
    pages = read_table(spark, data_dir, "pages")
    links = extract_declared_links(pages)
    if redirects:
        links = links.union(spark.read.parquet(redirects).select("url", "target"))
    return apply_url_rules(
        pages.select("page_id", "url"), build_rule_table(spark, rules), links
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        total_length(F.col("hit_spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sized_docs = docs.withColumn(
        "n_bytes", F.zeroifnull(F.octet_length("text")).cast("long")
    )
    doc_counts = count_tokens(
        sized_docs, get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the minimum id in its near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "fingerprint", "component_id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that already occurred earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate counts, and whether it is kept."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report the sequence and offset of each document piece after best-fit packing."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path, capacity, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files under ``root``, and report their contents."""
    output_dir = resolve_storage_root(spark, root)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=1
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
