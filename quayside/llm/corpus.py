"""Shared conventions and helpers for document operators.

A documents table has an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

* Null text is treated as empty, and texts are never truncated.
* Documents are ordered by ``doc_id``, nulls last. A hash of the text breaks ties, so results do
  not depend on partitioning.
* Rows with the same ``doc_id`` and ``text`` are duplicates of one document. The document is
  counted once, and all its rows get the same result.
* Other columns pass through under any name, unless an output column of that name replaces them.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.session import settings
from quayside.storage.scratch import materialize, scratch_scope
from quayside.storage.tables import TableStore

# Internal columns that identify a document and define its sort order. Never null.
KEY = ["doc", "digest"]

_MAX_ID = 2**63 - 1
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 2**22
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**22,
    "spark.sql.parquet.compression.codec": "zstd",
}


class AliasedTable:
    """Exposes a DataFrame as ``rows``, with columns aliased to avoid internal name collisions."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.rows = df.toDF(*(f"carried_{i}" for i in range(len(self._names))))

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise QuaysideError(f"The table has no column {name!r}, only {self._names}")
        return F.col(f"carried_{self._names.index(name)}")

    def restore(self, rows: DataFrame, **results: Column | str) -> DataFrame:
        """Restore the original column names, adding or replacing the columns in ``results``."""
        pending = {
            name: F.col(v) if isinstance(v, str) else v for name, v in results.items()
        }
        columns = []
        for i, name in enumerate(self._names):
            if name in pending:
                columns.append(pending.pop(name).alias(name))
            elif name.lower() not in results:
                columns.append(F.col(f"carried_{i}").alias(name))
        return rows.select(
            *columns, *(value.alias(name) for name, value in pending.items())
        )


class Corpus(AliasedTable):
    """Aliased documents with ``KEY`` columns. Any ``extra_key_cols`` are included in the digest."""

    def __init__(self, docs: DataFrame, *extra_key_cols: str):
        super().__init__(docs)
        doc_id = self["doc_id"].cast("long")
        text = self["text"].cast("string")
        self.text = F.coalesce(text, F.lit(""))
        self.rows = self.rows.select(
            "*",
            F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc"),
            F.xxhash64(doc_id, text, *(self[name] for name in extra_key_cols)).alias(
                "digest"
            ),
        )

    def texts(self, dtype: str = "string") -> DataFrame:
        """Select only the ``KEY`` and ``text`` columns."""
        return self.rows.select(*KEY, self.text.cast(dtype).alias("text"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition before expensive work if the input is too small for one split per core.

    This shuffles at most a few megabytes per core. Larger inputs are returned unchanged.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    plan_leaves = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        plan_leaves.apply(i).stats().sizeInBytes() for i in range(plan_leaves.size())
    )
    return (
        docs.repartition(parallelism)
        if n_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that matches many rows of a wide one.

    The narrow table grows with the corpus, so it is never broadcast, and a hash join avoids
    sorting the wide rows.
    """
    return df.hint("shuffle_hash")


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize a step to the checkpoint directory and clean up its shuffle files immediately.

    Arrow batches are capped at a few megabytes to keep JVM and Python buffers small.
    """
    with settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def materialize_stage(
    store: TableStore, name: str, stage: Callable[[], DataFrame]
) -> DataFrame:
    """Run a stage, store its output as ``name`` and delete its intermediate tables.

    If the stage already completed in the store's run, its output is read back instead.
    """
    if store.finished(name):
        return store.read(name)
    with scratch_scope(), settings(store.spark, _STEP_SETTINGS):
        return store.write(name, stage())
