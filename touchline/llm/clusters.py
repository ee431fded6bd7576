"""Connected components of the graph of verified similarity edges."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.runtime import materialize

# Approximate number of edges a task contracts at a time (about 100 MB of memory).
TASK_LINKS = 1_000_000


def _find_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with pointer jumping."""
    root = np.arange(count)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _label_components(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[col] for col in "ab" for batch in links]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    root = _find_roots(len(nodes), *endpoints.indices.to_numpy().reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _contract(
    flush_threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links, count = [], 0
    for batch in batches:
        links.append(batch)
        count += len(batch)
        if count > flush_threshold:
            yield _label_components(links)
            links, count = [], 0
    if count:
        yield _label_components(links)


def components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the materialized edge list ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Each partition first contracts its edges locally.
    A node assigned several local roots connects those roots, and a distributed connected components
    pass then merges them.
    """
    local_roots = links.mapInArrow(
        partial(_contract, TASK_LINKS), "node binary, root binary"
    )
    root_aggs = [F.min("root").alias("root"), F.collect_list("root").alias("roots")]
    nodes = materialize(local_roots.groupBy("node").agg(*root_aggs))
    root_edges = nodes.select(F.col("root").alias("a"), F.explode("roots").alias("b"))
    merged = connected_components(root_edges.filter(F.col("a") != F.col("b")))
    labelled = nodes.join(merged.toDF("root", "component"), "root", "left")
    return materialize(
        labelled.select("node", F.coalesce("component", "root").alias("component"))
    )
