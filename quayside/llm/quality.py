"""Quality filtering based on per-document metrics and per-host boilerplate detection.

Everything here runs as built-in Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import (
    KEY,
    Corpus,
    hint_shuffle_hash,
    repartition_if_small,
    materialize_step,
)
from quayside.llm.spans import (
    let,
    merged,
    or_empty,
    span,
    total_length,
    remove_line_spans,
)
from quayside.operators.frames import with_column_evaluated_once
from quayside.operators.joins import join_skewed

_WORD = r"[^\x20\x09-\x0D]+"
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    It fails the base rules with fewer than ``min_words``, or with more than ``max_repeat_percent``
    of its words in n-grams of ``repeat_window`` words that occur more than once in the document.

    A line is boilerplate if it occurs in more than ``max_line_documents`` of a host's documents and
    in more than ``max_line_percent`` of them. A document is ``depleted`` if dropping such lines
    removes more than ``max_lost_percent`` of its words or leaves fewer than ``min_words``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: float = 30
    max_line_documents: int = 4
    max_line_percent: float = 1
    max_lost_percent: float = 50


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Remove boilerplate lines from each ``text``, and flag whether the document is ``kept``.

    Also adds ``base_failed``, ``depleted``, ``n_removed_lines``, ``n_removed_words``, and these
    metrics of the input text: ``n_words``, split on ASCII whitespace; ``word_chars``, the code
    points in words; ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier
    line; and ``n_repeat_words``.

    Across documents, lines are compared after lowercasing and normalizing whitespace and numbers.
    Documents with identical text count once toward line frequencies, so duplicate documents are
    not mistaken for boilerplate. Null hosts form one group. Null text stays null, has no words and
    fails. For ties, duplicate rows and other columns see ``quayside.llm.corpus``.
    """
    corpus = Corpus(repartition_if_small(docs), host)
    lines = materialize_step(_hash_lines(corpus, host))
    boilerplate = materialize_step(_find_frequent_lines(lines, rules))
    removed_line = F.struct(
        span(F.col("line_no"), F.col("line_no") + 1).alias("span"), "n_words"
    )
    removals = materialize_step(
        join_skewed(lines, boilerplate, ["host", "line"], "left_semi")
        .groupBy(*KEY)
        .agg(F.collect_set(removed_line).alias("lost"))
        .select(
            *KEY,
            merged(F.col("lost.span")).alias("spans"),
            F.aggregate(
                "lost.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_lost"),
        )
    )
    with_metrics = with_column_evaluated_once(
        corpus.rows, "base", _compute_metrics(corpus.text, rules.repeat_window)
    )
    n_words = F.col("base.n_words")
    n_removed = F.zeroifnull("n_lost")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("base.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < rules.min_words)
        | (100 * n_removed > rules.max_lost_percent * n_words)
    )
    return corpus.restore(
        with_metrics.join(hint_shuffle_hash(removals), KEY, "left"),
        text=remove_line_spans(corpus["text"], F.col("spans")),
        **{name: f"base.{name}" for name in METRIC_COLUMNS},
        n_removed_lines=total_length(or_empty("spans")),
        n_removed_words=n_removed,
        base_failed=base_failed,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def _hash_lines(corpus: Corpus, host: str) -> DataFrame:
    """Return each non-blank line with hashes of its ``host``, document and normalized ``line``."""
    single_spaced = F.trim(F.regexp_replace("line", _IRREGULAR_SPACE, " "))
    normalized = F.regexp_replace(F.lower(single_spaced), "[0-9]+", "0")
    n_spaces = F.octet_length("normal") - F.octet_length(
        F.replace("normal", F.lit(" "))
    )
    hashes = {"host": F.xxhash64(corpus[host]), "content": F.xxhash64(corpus.text)}
    return (
        corpus.rows.withColumns(hashes)
        .select(
            *KEY,
            *hashes,
            F.posexplode(F.split(corpus.text, "\n")).alias("line_no", "line"),
        )
        .where(F.col("line").rlike(_WORD))
        .withColumn("normal", normalized)
        .withColumns({"line": F.xxhash64("normal"), "n_words": n_spaces + 1})
        .drop("normal")
    )


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    # count_distinct also shuffles by the counted value, so a hot host or line does not cause skew.
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("content").alias("n_on_host")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("n_documents")
    )
    candidates = line_counts.where(F.col("n_documents") > rules.max_line_documents)
    return (
        join_skewed(candidates, host_counts, "host")
        .where(100 * F.col("n_documents") > rules.max_line_percent * F.col("n_on_host"))
        .select("host", "line")
    )


def _compute_metrics(text: Column, window: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL)),
            let(lines, _count_duplicates),
            _count_repeated_words(words, window),
        )
        metrics = zip(METRIC_COLUMNS, values, strict=True)
        return F.struct(*(value.cast("long").alias(name) for name, value in metrics))

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), build_metrics)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column, window: int) -> Column:
    def get_ngram_words(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(window)]

    def build_ngram(start: Column) -> Column:
        word_span = span(start, start + window)
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("text"),
            word_span.alias("span"),
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1))
            )

        return total_length(let(F.filter(sorted_ngrams, has_duplicate)["span"], merged))

    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram_words(start)))
    # Most texts have no repeated n-grams, so check the hashes first to avoid the sort.
    return (
        F.when(F.size(words) <= window, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)
        )
    )
