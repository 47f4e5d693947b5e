"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import QuaysideError
from quayside.storage.locations import Location, OwnLocation

logger = logging.getLogger(__name__)

_scoped_folders: ContextVar[list[OwnLocation] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory, falling back to a temporary one in local mode only.

    The temporary directory, including any trial-run tables, is deleted on application exit.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise QuaysideError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = Location(spark, tempfile.gettempdir()).new_child("quayside-")
        sc.setCheckpointDir(temp_folder.path)
        temp_folder.remove_at_exit()
        path = sc.getCheckpointDir()
    return Location(spark, path)


def resolve_storage_root(spark: SparkSession, root: str | None) -> str:
    """Return ``root`` if set, otherwise a new path in the checkpoint directory for a trial run."""
    if not root:
        root = get_checkpoint_folder(spark).new_child("quayside-root-").path
        logger.info("No storage root was given, so tables are stored in %s", root)
    return str(root)


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage, retained until exit by default, and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so downstream joins broadcast the table only if it is actually small.
    """
    return _store(table)[0]


def iterate(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame], n_iter: int
) -> DataFrame:
    """Apply ``step_fn`` repeatedly, materializing each result and deleting the previous one."""
    previous_folder = None
    for _ in range(n_iter):
        state, folder = _store(step_fn(state))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return state


def _store(table: DataFrame) -> tuple[DataFrame, OwnLocation]:
    spark = table.sparkSession
    with get_checkpoint_folder(spark).new_child("quayside-step-") as folder:
        # Disable dictionary encoding: writes are faster and file size better reflects memory use.
        table.write.option("parquet.enable.dictionary", False).parquet(folder.path)
    if (scope := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return spark.read.schema(table.schema).parquet(folder.path), folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in this block when it exits, rather than at application exit.

    This stops long-running streams from accumulating intermediate tables from every micro-batch.
    """
    folders: list[OwnLocation] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
