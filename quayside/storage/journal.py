"""Log-structured tables that are updated through small atomic commits instead of full rewrites.

A commit consists of a Parquet directory under ``data`` and an empty marker file under ``log``,
which is written last. Readers discover commits only through markers, so a partial commit is never
visible. Concurrent ``append`` calls are safe; all other writes require exclusive access.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.ranking import get_latest_records
from quayside.storage.locations import Location, OwnLocation


class Commit(NamedTuple):
    """Commit metadata encoded in a marker name. Supersedes commits from ``replaces`` on, if set."""

    number: int
    replaces: int | None
    label: str
    folder: str

    @classmethod
    def parse(cls, marker_name: str) -> "Commit":
        """Parse a commit from its marker file name."""
        number, replaces, label, folder, _ = marker_name.split(".")
        return cls(int(number), int(replaces) or None, label, folder)

    @property
    def marker_prefix(self) -> str:
        """The marker name without its random suffix. Marker names sort in commit order."""
        return f"{self.number:012d}.{self.replaces or 0}.{self.label}.{self.folder}."


class Journal:
    """A table backed by a commit log.

    Columns are matched by name to the DDL schema: extra ones are dropped, missing ones are null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, fold_every: int = 16
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.log = Location(spark, path) / "log"
        self._data = Location(spark, path) / "data"
        self._fold_every = fold_every
        self._own: dict[str, tuple[OwnLocation, OwnLocation]] = {}

    def append(self, df: DataFrame) -> None:
        """Append rows as a new commit."""
        self._commit(df)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(df, replaces=1)

    def add_batch(
        self,
        df: DataFrame,
        label: str = "",
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> None:
        """Append a micro-batch, skipping it if its ``label`` matches that of the latest commit.

        By default, every 16th batch is compacted with the previous 15, every 256th with the
        previous 255, and so on. This keeps both the commit count and write amplification low.
        """
        commits = self.commits()
        if label and commits and commits[-1].label == label:
            return
        number, span = self.next_number(), 1
        while number % (span * self._fold_every) == 0:
            span *= self._fold_every
        to_compact = [commit for commit in commits if commit.number > number - span]
        if not to_compact:
            self._commit(df, label)
            return
        # Vacuum before compacting to retain the commits that active readers may still be using.
        self.vacuum()
        compacted_df = compact_fn(self.read(to_compact).unionByName(df.to(self.schema)))
        self._commit(
            compacted_df, label, replaces=to_compact[0].replaces or to_compact[0].number
        )

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read a snapshot of ``commits`` (default: all active). Later commits are not visible."""
        commits = self.commits() if commits is None else commits
        paths = [(self._data / commit.folder).path for commit in commits]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        active = []
        for commit in map(Commit.parse, self.log.names()):
            if commit.replaces:
                active = [
                    earlier for earlier in active if earlier.number < commit.replaces
                ]
            active.append(commit)
        return active

    def next_number(self) -> int:
        """Return the next commit number."""
        return max((commit.number for commit in self.commits()), default=0) + 1

    def vacuum(self) -> list[str]:
        """Delete superseded commits that were written by this instance.

        Returns the superseded directories from earlier runs, which their owner must clean up.
        """
        active = {commit.folder for commit in self.commits()}
        for folder in self._own.keys() - active:
            for location in self._own.pop(folder):
                location.remove()
        superseded = {Commit.parse(name).folder for name in self.log.names()} - active
        return [
            (self._data / name).path
            for name in self._data.names()
            if name in superseded
        ]

    def _commit(
        self, df: DataFrame, label: str = "", replaces: int | None = None
    ) -> None:
        if label and not label.isidentifier():
            raise ValueError(
                f"A label is made of letters, digits and underscores, not {label!r}"
            )
        with self._data.new_child() as folder:
            df.to(self.schema).write.parquet(folder.path)
        commit = Commit(self.next_number(), replaces, label, folder.name)
        marker = self.log.new_child(commit.marker_prefix)
        marker.make_marker()
        self._own[folder.name] = (marker, folder)


class UpsertTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the batch size.

    For each key, the row with the highest ``version`` columns wins, with ties going to the latest
    commit. Uncompacted commits are deduplicated at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        fold_every: int = 16,
    ):
        self._journal = Journal(spark, path, f"{schema}, _commit bigint", fold_every)
        self._keys = keys
        self._order = [*version, "_commit"]

    def merge(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, which must contain at most one row per key.

        A merge with the same ``label`` as the previous one is treated as a replay and skipped.
        """
        versioned_df = df.withColumn("_commit", F.lit(self._journal.next_number()))
        self._journal.add_batch(versioned_df, label, self._resolve)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. ``among`` filters the keys before deduplication."""
        commits = self._journal.commits()
        df = self._journal.read(commits)
        if among is not None:
            df = df.join(among.select(*self._keys), list(self._keys), "left_semi")
        return (self._resolve(df) if len(commits) > 1 else df).drop("_commit")

    def unresolved(self) -> DataFrame:
        """Read without deduplicating. This avoids a shuffle but may include superseded rows."""
        return self._journal.read().drop("_commit")

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._journal.commits())

    def n_merges(self) -> int:
        """Return the number of merges committed so far."""
        return self._journal.next_number() - 1

    def _resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self._keys, self._order)
