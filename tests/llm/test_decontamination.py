"""Test contamination detection against a brute-force comparison of all windows and benchmark items."""

import random
import re

import pytest

from quayside.llm.decontamination import find_contamination
from tests.builders import get_physical_plan
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids), bool(hit_positions)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (4, 1), (3, 7)])
def test_matches_brute_force(spark, window, gram):
    rng = random.Random(0)
    item_words = generate_text(1, 40).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[20:])),
        (9, "Short, but WHOLE"),
        (None, "映画"),
        (3, "na " * 30),
        (4, " ".join(rng.choices("ab", k=60))),
        (5, "?!"),
        (6, None),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n)} {' '.join(item_words[n : n + 9 + n % 3])} end"
            for n in range(2, 30)
        ),
        "-\n".join(item_words[:6]),
        "_".join(item_words[6:12]),
        "short but whole short but",
        "na " * 5000,
        *(" ".join(rng.choices("ab", k=80)) for _ in range(10)),
        f"{generate_text(50, 200_000)} {' '.join(item_words[-10:])}",
    ]
    docs = documents(spark, enumerate(texts))
    rows = find_contamination(
        docs, benchmark(spark, items), window, gram=gram
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = [
            position for start, end in row.hit_spans for position in range(start, end)
        ]
        actual = row.n_words, hit_positions, row.item_ids, row.contaminated
        assert actual == brute_force_contamination(row.text, items, window)


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b c")]), benchmark(spark, [])
    )
    assert_rows(
        result_df.select("n_words", "item_ids", "contaminated"), [(3, [], False)]
    )


def test_word_count_handles_boundary_characters_and_edge_case_rows(spark):
    # Synthetic texts: each character appears at both ends and twice in the middle.
    chars = [*map(chr, range(0x180)), "\u2028", "\ufffd", "😀"]
    texts = [*EDGE_CASE_TEXTS, *(f"{char}a{char}{char}b{char}" for char in chars)]
    rows = [
        *enumerate(texts),
        (7, "a b"),
        (7, "a b"),
        (7, "c"),
        (None, "a b c"),
        (None, None),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, "a b")])
    )
    expected = [(doc_id, text, len(split_words(text))) for doc_id, text in rows]
    assert_rows(result_df.select("doc_id", "text", "n_words"), expected)


def test_word_count_regex_avoids_ranges_and_captured_text_and_is_pruned_when_unused(
    spark,
):
    result_df = find_contamination(
        documents(spark, [(1, "a b c")]), benchmark(spark, [])
    )
    [(pattern, group)] = re.findall(
        r"regexp_extract_all\(.*?, (\[\^\S+), (\d)\)", get_physical_plan(result_df)
    )
    assert "-" not in pattern and re.match(pattern, "word")[int(group)] is None
    assert "regexp" not in get_physical_plan(result_df.drop("n_words"))
