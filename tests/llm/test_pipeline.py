"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.storage.scratch import get_checkpoint_folder
from tests.builders import failing
from tests.comparison import assert_rows
from tests.llm.corpora import documents, generate_text, get_tokenizer_path


def test_removes_injected_defects_and_preserves_clean_text(spark, tmp_path):
    clean_texts = {n: generate_text(n, 80) for n in range(8)}
    passage = "\n".join(generate_text(n, 20) for n in range(20, 23))
    long_text = generate_text(30, 3000)
    benchmark_text = generate_text(40, 25)
    rows = [
        *((n, f"{clean_texts[n]}\nAll rights reserved", "site") for n in range(6)),
        (6, f"{clean_texts[6]}\n{passage}"),
        (7, f"{passage}\n{clean_texts[7]}"),
        (8, passage),
        (9, long_text),
        (10, f"{long_text} altered"),
        (11, "too short"),
        (12, "again and " * 30),
        (13, f"{generate_text(50, 40)} {benchmark_text}"),
        (14, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).decode
    expected = clean_texts | {6: f"{clean_texts[6]}\n{passage}", 9: long_text}
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_line_dedup_recomputes_character_counts(spark):
    docs = documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\né")]).withColumn(
        "n_chars", F.lit(99)
    )
    assert_rows(
        corpus_pipeline.dedup_lines(spark, docs, "").select("n_chars"), [(5,), (1,)]
    )


def test_failed_run_resumes_and_cleans_up_intermediate_tables(
    spark, tmp_path, root, monkeypatch
):
    docs = documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    initial_checkpoints = get_checkpoint_folder(spark).names()

    def run_pipeline(first_stage, second_stage, run_id):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run(spark, str(tmp_path), root=root, run_id=run_id)

    def failing_stage(spark, docs, sf_dir):
        return failing(docs)

    def select_text(spark, docs, sf_dir):
        return docs.select("text")

    with pytest.raises(Exception, match="made to fail"):
        run_pipeline(corpus_pipeline.dedup_lines, failing_stage, "monday")
    assert_rows(
        run_pipeline(failing_stage, select_text, "monday"), [("a\nb\nc",), ("d",)]
    )
    assert get_checkpoint_folder(spark).names() == initial_checkpoints
    assert_rows(
        run_pipeline(select_text, select_text, "tuesday"),
        [("a\nb\nc",), ("a\nb\nc\nd",)],
    )
