"""Partition-local union-find with path compression, used as a combiner for connected components."""

import sys
from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NODES_IN_MEMORY = 500_000


def link_to_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite edges ``(a, b)`` so each node points to the smallest node in its local component."""
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    def flush_edges(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parents)
        edges = pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )
        parents.clear()
        return edges

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _MAX_NODES_IN_MEMORY:
            yield flush_edges(batch.schema)
    if parents:
        yield flush_edges(batch.schema)
