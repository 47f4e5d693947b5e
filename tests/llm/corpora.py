"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "Tab\tand\x0bother\x0cspace\r\nand\u00a0no-break\u3000wide \u2003 ones  ",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ straße e\u0301 映画 😀 𠜎 \x00 end",
    "a  <|endoftext|> b<|startoftext|>c <s> </s> it's we'll 1,234.5 x.'s",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic word sequence that is unlikely to match that of another seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "th",
        "en",
        "ßu",
        "Ob",
        "ing",
        "za",
        "ch",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
