"""Line-level deduplication: remove runs of lines that occurred earlier in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import KEY, Corpus, hint_shuffle_hash, materialize_step
from quayside.llm.spans import let, merged, or_empty, span, remove_line_spans
from quayside.operators.joins import join_skewed

_PADDING = " \t\x0b\x0c\r"
# 128 bits in total, so accidental collisions are negligible even with trillions of windows.
_HASH_COLUMNS = ["hash_1", "hash_2"]


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove repeated runs of ``window`` consecutive lines, keeping the first occurrence.

    Occurrences are ordered by document, then by line number. Windows overlap and are evaluated on
    the original input. Lines are split on ``\\n`` and trimmed before comparison. Blank lines are
    excluded from windows, and are removed only if they fall inside a removed window.

    Rewrites ``text``, and adds the input's ``n_lines`` and the zero-based line ranges in
    ``removed_spans``. Null text stays null and, like empty text, has no lines. Texts shorter than a
    window are unchanged. For ties, duplicate rows and other columns see ``quayside.llm.corpus``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus(docs)
    windows = materialize_step(
        corpus.rows.select(*KEY, F.inline(_hash_line_windows(corpus.text, window)))
    )
    position = F.struct(*KEY, "lines")
    duplicate_windows = materialize_step(
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min(position).alias("first"), F.count("*").alias("n_places"))
        .where(F.col("n_places") > 1)
    )
    removals = materialize_step(
        join_skewed(windows, duplicate_windows, _HASH_COLUMNS, "inner")
        .where(position != F.col("first"))
        .groupBy(*KEY)
        .agg(F.collect_set("lines").alias("spans"))
        .withColumn("spans", merged(F.col("spans")))
    )
    n_lines = F.when(corpus.text == "", 0).otherwise(F.size(F.split(corpus.text, "\n")))
    return corpus.restore(
        corpus.rows.join(hint_shuffle_hash(removals), KEY, "left"),
        text=remove_line_spans(corpus["text"], F.col("spans")),
        n_lines=n_lines.cast("long"),
        removed_spans=or_empty("spans"),
    )


def _hash_line_windows(text: Column, window: int) -> Column:
    """Return the hashes of each sliding window in a text and the span of ``lines`` it covers."""

    def trim_and_number(line: Column, line_no: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_PADDING)).alias("text"), line_no.alias("number")
        )

    def hash_windows(lines: Column) -> Column:
        def hash_window_at(first_line: Column, index: Column) -> Column:
            window_lines = [F.get(lines, index + offset) for offset in range(window)]
            texts = [line["text"] for line in window_lines]
            hashes = [
                F.xxhash64(F.lit(name), *texts).alias(name) for name in _HASH_COLUMNS
            ]
            line_span = span(first_line["number"], window_lines[-1]["number"] + 1)
            return F.when(
                window_lines[-1].isNotNull(),
                F.struct(*hashes, line_span.alias("lines")),
            )

        return F.array_compact(F.transform(lines, hash_window_at))

    lines = F.transform(F.split(text, "\n"), trim_and_number)
    return let(F.filter(lines, lambda line: line["text"] != ""), hash_windows)
