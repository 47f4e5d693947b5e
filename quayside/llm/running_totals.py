"""Running totals over a whole table, avoiding the single partition of a global window."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import lengths_to_offsets
from quayside.llm.corpus import materialize_step


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add an inclusive cumulative sum of each amount. Amounts must be non-null and non-negative.

    Each task sums one range partition. The input is read twice: once to sample and once to sort.
    """
    names = list(amounts)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_totals = dict.fromkeys(names, 0)
        for batch in filter(len, batches):
            for name in names:
                totals = np.cumsum(batch[name].to_numpy()) + last_totals[name]
                last_totals[name] = totals[-1]
                batch = batch.set_column(
                    batch.schema.names.index(name), name, pa.array(totals)
                )
            yield batch

    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({name: amount.cast("long") for name, amount in amounts.items()})
        .withColumn("_range", F.spark_partition_id())
    )
    local_sums = materialize_step(sorted_df.mapInArrow(accumulate, sorted_df.schema))
    # Collects one row per shuffle partition, regardless of the input size.
    partition_totals = (
        local_sums.groupBy("_range")
        .agg(*(F.max(name).alias(name) for name in names))
        .toArrow()
    )
    partition_totals = partition_totals.sort_by("_range")
    offsets = {
        f"_before_{name}": lengths_to_offsets(partition_totals[name].to_numpy())[:-1]
        for name in names
    }
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": partition_totals["_range"], **offsets})
    )
    return (
        local_sums.join(F.broadcast(offsets_df), "_range")
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in names})
        .drop("_range", *offsets)
    )
