"""Connected components of the duplicate graph, with edges contracted within each partition before any shuffle."""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.operators.graph import component_roots

LINKS_PER_TASK = 500_000
_BATCHES_PER_CHUNK = 256


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is a materialized edge list (``node_a``, ``node_b``). As in a partial aggregation, each task first
    contracts its own edges into star graphs. The global passes then only need to merge stars from different
    tasks, so they converge in fewer iterations.
    """
    n_partitions = max(ceil(links.count() / LINKS_PER_TASK), 1)
    return component_roots(
        links.coalesce(n_partitions).mapInArrow(_to_star_edges, links.schema)
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        links = pa.Table.from_batches(chunk)
        node_ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in links.columns]),
            return_inverse=True,
        )
        root = np.arange(len(node_ids))
        endpoints = endpoints.reshape(2, -1)
        while not np.array_equal(*endpoints):
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
        is_non_root = root != np.arange(len(node_ids))
        yield pa.record_batch(
            [node_ids[is_non_root], node_ids[root[is_non_root]]], schema=links.schema
        )
