"""Distributed connected components.

The algorithm alternates two steps, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). First,
edges are partitioned by their larger endpoint and each task runs union-find locally. Then each edge is redirected to
the smallest neighbour of its smaller endpoint. Even long paths converge in a logarithmic number of iterations.

The edges of a high-degree node never end up in a single task: each chunk emits at most one edge from it to a smaller
node, and its incoming edges go through a salted join. Every iteration is staged to shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.arrays import label_components
from airshed.llm.hot_keys import HotKeys
from airshed.llm.tasks import Columns, map_chunks, map_groups, numpy_columns
from airshed.operators.frames import aggregate, to_schema_ddl
from airshed.sources.scratch import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``pairs`` is an edge list with two integer or string columns. Edges are undirected and may be duplicated.
    Self-loops and edges with a null endpoint are ignored.
    """
    edges = (
        pairs.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    schema = to_schema_ddl(edges)
    # Edges are often produced by Python code. Stage them first so a task does not need two Python workers at once.
    edges = map_chunks(stage(edges), _find_local_components, schema)
    while True:
        edges = stage(map_groups(edges, ["node"], _find_local_components, schema))
        if _has_converged(edges):
            return edges
        parents = stage(
            aggregate(edges, ["node"], {"above": "min(root)"}).withColumnRenamed(
                "node", "root"
            )
        )
        hot_roots = HotKeys.of(edges, ["root"])
        edges = hot_roots.join(edges, parents, ["node"], "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )


def _find_local_components(chunk: pa.RecordBatch) -> Iterator[Columns]:
    nodes, endpoints = np.unique(
        np.concatenate(numpy_columns(chunk, "node", "root")), return_inverse=True
    )
    root = label_components(len(nodes), *np.split(endpoints, 2))
    is_child = root != np.arange(len(nodes))
    yield {"node": nodes[is_child], "root": nodes[root[is_child]]}


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, points_up)")
    degrees = aggregate(
        endpoints, ["member"], {"n_links": "count(*)", "n_up": "sum(points_up)"}
    )
    return degrees.where("n_up > 0 AND n_links > 1").count() == 0
