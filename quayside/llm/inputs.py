"""Locate the input tables and tokenizers used by corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import QuaysideError
from quayside.sources.inputs import get_input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``benchmark`` table in ``data_dir``."""
    return spark.read.parquet(get_input_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise QuaysideError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
