"""Test deduplication of repeated line sequences against hand-computed results."""

from quayside.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_rows
from tests.llm.corpora import documents


def test_removes_later_duplicate_windows_and_merges_overlapping_spans(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\na\nb\nc\nd\ny", "x\ny", [(1, 5)]),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
        (4, "\n a\r\n\nb\t\nc\n", "\n", [(1, 5)]),
        (5, "s\ns\ns\ns\ns", "s", [(1, 5)]),
        (6, "c\nd\ny\nq\nb\nc\nd", "q", [(0, 3), (4, 7)]),
        (7, "A\nb\nc", "A\nb\nc", []),
        (8, "\n\n\n\n\n", "\n\n\n\n\n", []),
        (9, None, None, []),
        (None, "b\nc\nd", "", [(0, 3)]),
    ]
    rows = remove_repeated_lines(
        documents(spark, [case[:2] for case in cases])
    ).collect()
    actual = [(row.doc_id, row.text, [*map(tuple, row.removed_spans)]) for row in rows]
    assert sorted(actual, key=str) == [
        (doc_id, *expected) for doc_id, _, *expected in cases
    ]


def test_deduplicates_documents_with_many_lines(spark):
    lines = [f"line {n}" for n in range(60_000)]
    edited_lines = [f"own {n}" if n % 4 == 0 else line for n, line in enumerate(lines)]
    docs = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))])
    expected = [(60_000, "\n".join(lines)), (60_000, "\n".join(edited_lines[::4]))]
    assert_rows(remove_repeated_lines(docs).select("n_lines", "text"), expected)
