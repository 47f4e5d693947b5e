"""Tests for the quality rules against hand-computed expected values."""

from quayside.llm.quality import METRIC_COLUMNS, QualityRules, judge_quality
from tests.comparison import assert_rows
from tests.llm.corpora import documents, generate_text


def make_numbered_words(n_words: int) -> str:
    return " ".join(f"{n:06d}" for n in range(n_words))


def test_computes_base_metrics(spark):
    nine_words = "a b c d e f g h i"
    cases = [
        (None, 0, 0, 0, 0, 0, True),
        ("#é 😀|\n\n \n#é 😀|\n \n#é 😀| \n#é 😀|", 8, 16, 8, 2, 0, True),
        ("x " * 8, 8, 8, 0, 0, 0, True),
        ("x " * 9, 9, 9, 0, 0, 9, True),
        (make_numbered_words(19), 19, 114, 0, 0, 0, True),
        (make_numbered_words(20), 20, 120, 0, 0, 0, False),
        (
            f"{nine_words}\t{make_numbered_words(42)}\n{nine_words}",
            60,
            270,
            0,
            0,
            18,
            False,
        ),
        (
            f"{nine_words}\t{make_numbered_words(41)}\n{nine_words}",
            59,
            264,
            0,
            0,
            18,
            True,
        ),
        (
            f"{make_numbered_words(100_000)} {make_numbered_words(10_000)}",
            110_000,
            660_000,
            0,
            0,
            20_000,
            False,
        ),
    ]
    docs = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    assert_rows(
        judge_quality(docs).select("text", *METRIC_COLUMNS, "base_failed"), cases
    )


def test_boilerplate_is_counted_per_host_and_distinct_text(spark):
    bodies = [generate_text(seed, 25) for seed in range(9)]
    menu = generate_text(99, 30)
    cases = [
        (f"{bodies[0]}\nPage 1 of 9", None, bodies[0], 4, True),
        (f"PAGE  22 of 30 \n{bodies[1]}\npage 3 of 9", None, bodies[1], 8, True),
        (
            f"{make_numbered_words(19)}\nPage 2 of 9",
            None,
            make_numbered_words(19),
            4,
            False,
        ),
        (f"{bodies[2]}\nPage 1 of 9", "other", f"{bodies[2]}\nPage 1 of 9", 0, True),
        *((f"{menu}\n{text}", "menus", text, 30, False) for text in bodies[3:6]),
        *[(bodies[6], "copies", bodies[6], 0, True)] * 5,
        *((f"{text}\nRare", "large", f"{text}\nRare", 0, True) for text in bodies[:3]),
        *((text, "large", text, 0, True) for text in bodies[3:6]),
    ]
    docs = documents(spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)])
    quality_df = judge_quality(
        docs, QualityRules(max_line_documents=2, max_line_percent=50)
    )
    assert_rows(
        quality_df.select("source", "text", "n_removed_words", "kept"),
        [case[1:] for case in cases],
    )
