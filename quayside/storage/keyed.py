"""A table that stores and overwrites rows by partition key, with unbounded key cardinality.

A directory per key would create millions of small files, and Spark's dynamic partition overwrite
can neither truncate a key nor replace several atomically. Instead, each load writes its rows,
sorted by key, to a new directory, then commits to a catalog that maps each key to its current load.
Files are immutable, and writes keep the input's parallelism however large a key is.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import NotStoredError
from quayside.operators.joins import join_skewed
from quayside.storage.journal import UpsertTable
from quayside.storage.locations import Location

PARTITION_KEY = "partition_key"

_CLEANUP_INTERVAL = 64


class KeyedTable:
    """A table keyed by the string column ``partition_key``, with a catalog of its keys."""

    def __init__(
        self, spark: SparkSession, path: str, row_schema: str, catalog_schema: str
    ):
        """Both schemas are DDL strings and must include the partition key."""
        self.spark = spark
        self._row_schema = StructType.fromDDL(row_schema)
        self._loads = Location(spark, path) / "loads"
        self._catalog = UpsertTable(
            spark, f"{path}/catalog", f"{catalog_schema}, load string", [PARTITION_KEY]
        )

    def replace(self, entries: DataFrame, rows: DataFrame) -> None:
        """Atomically register the keys in ``entries`` and overwrite their data with ``rows``.

        Requires one entry per key and an entry for every row's key. Keys with no rows are truncated.
        """
        with self._loads.new_child("load=") as folder:
            rows.to(self._row_schema).sortWithinPartitions(PARTITION_KEY).write.parquet(
                folder.path
            )
        self._catalog.merge(
            entries.withColumn("load", F.lit(folder.name.removeprefix("load=")))
        )

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._catalog.exists()

    def catalog(self, among: DataFrame | None = None) -> DataFrame:
        """Return the catalog entries, optionally filtered to the keys in ``among``."""
        return self._catalog.read(among).drop("load")

    def row_counts(self) -> DataFrame:
        """Return the catalog with each key's row count in ``n_rows``."""
        counts_df = self.read().groupBy(PARTITION_KEY).agg(F.count("*").alias("n_rows"))
        return (
            self.catalog().join(counts_df, PARTITION_KEY, "left").fillna(0, ["n_rows"])
        )

    def read(self) -> DataFrame:
        """Read the current rows for all keys."""
        return self._current_rows(self.loads())

    def loads(self) -> list[str]:
        """Return the IDs of the active loads, ordered by key count descending."""
        key_counts = self._catalog.read().groupBy("load").count().collect()
        return [row.load for row in sorted(key_counts, key=lambda row: -row["count"])]

    def read_key(self, key: str) -> DataFrame:
        """Read the rows for one key, scanning only its current load."""
        entry = self._catalog.read().where(F.col(PARTITION_KEY) == key).first()
        if entry is None:
            raise NotStoredError(f"The key {key!r} is not registered")
        return (
            self._read_loads([entry.load])
            .where(F.col(PARTITION_KEY) == key)
            .drop("load")
        )

    def compact(self, max_loads: int = 1) -> None:
        """Compact the smallest loads into one, dropping stale rows, leaving at most ``max_loads``.

        Like any other write, compaction is atomic. Each key's rows and catalog entry are unchanged.
        """
        if load_ids := self.loads()[max_loads - 1 :]:
            entries = self._catalog.read().where(F.col("load").isin(load_ids))
            self.replace(
                entries,
                self._current_rows(load_ids, pure=False).hint(
                    "rebalance", PARTITION_KEY
                ),
            )

    def tidy(self) -> None:
        """Periodically compact small loads. Streams call this after every micro-batch."""
        if self._catalog.n_merges() % _CLEANUP_INTERVAL == 0:
            self.compact(_CLEANUP_INTERVAL)

    def _current_rows(self, load_ids: list[str], pure: bool = True) -> DataFrame:
        """Read loads, dropping stale rows. A table's only load has none, so it is ``pure``."""
        df = self._read_loads(load_ids)
        if len(load_ids) > 1 or not pure:
            catalog_df = self._catalog.read().select(PARTITION_KEY, "load")
            df = join_skewed(df, catalog_df, [PARTITION_KEY, "load"], "left_semi")
        return df.drop("load")

    def _read_loads(self, load_ids: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self._row_schema]).add("load", "string")
        )
        if not load_ids:
            return reader.parquet().limit(0)
        paths = [(self._loads / f"load={load_id}").path for load_id in load_ids]
        return reader.option("basePath", self._loads.path).parquet(*paths)
