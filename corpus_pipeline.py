"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns. Null text is treated as empty, a null ``doc_id`` sorts last, and
every stage accepts an empty table; see ``quayside.llm.corpus`` for details.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import AliasedTable, materialize_stage
from quayside.llm.decontamination import find_contamination
from quayside.llm.inputs import read_table, get_tokenizer_path
from quayside.llm.line_dedup import remove_repeated_lines
from quayside.llm.packing import tokenize_into_pieces, pack_pieces
from quayside.llm.quality import judge_quality
from quayside.llm.simhash import drop_near_duplicates
from quayside.storage.scratch import get_checkpoint_folder
from quayside.storage.tables import TableStore

SEQUENCE_TOKENS = 2048


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts count as too short. Null sources are grouped as one source. Duplicate
    rows get the same result.
    """
    return _apply_text_operator(
        docs, lambda df: judge_quality(df).where("kept"), "source"
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents left empty as a result.

    Texts that were already null or blank are unchanged. Duplicate rows get the same result.
    """
    is_emptied = (F.size("removed_spans") > 0) & ~F.col("text").rlike(r"\S")
    return _apply_text_operator(
        docs, lambda df: remove_repeated_lines(df).where(~is_emptied)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row for the first document in each near-duplicate cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Texts with no words are kept. Duplicate rows get the same result.
    """
    aliased = AliasedTable(docs)
    flagged_df = find_contamination(
        _select_operator_input(aliased), read_table(spark, sf_dir, "benchmark")
    )
    return aliased.restore(flagged_df.where("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence.

    Every row is packed; a null text yields only the end token. Other columns are dropped.
    """
    pieces_df = tokenize_into_pieces(
        docs, get_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )
    packed_df = pack_pieces(pieces_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Outputs are stored by stage name under ``root`` or, by default, in the checkpoint directory
    until the application exits. To resume an interrupted run, pass the same root and ``run_id``.
    """
    if not root:
        staging_dir = get_checkpoint_folder(spark).new_child("quayside-stages-")
        staging_dir.make_folder()
        staging_dir.remove_at_exit()
        root = staging_dir.path
    store = TableStore(spark, root, run_id)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_stage(store, name, partial(stage, spark, docs, sf_dir))
    return docs


def _select_operator_input(aliased: AliasedTable, *extra_cols: str) -> DataFrame:
    """Expose only the columns an operator needs, so its output cannot overwrite the others."""
    return aliased.rows.withColumns(
        {name: aliased[name] for name in ("doc_id", "text", *extra_cols)}
    )


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *extra_cols: str
) -> DataFrame:
    """Apply an operator and return the remaining rows with updated ``text`` and ``n_chars``."""
    aliased = AliasedTable(docs)
    updates = {"text": F.col("text")}
    if dtype := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = F.length("text").cast(dtype)
    return aliased.restore(
        operator(_select_operator_input(aliased, *extra_cols)), **updates
    )
