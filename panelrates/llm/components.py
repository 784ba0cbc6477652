"""Distributed connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Edges are hash-partitioned on both endpoints into size-bounded blocks, so high-degree nodes do not cause skew. Each
block is solved independently. Every node is then relabeled with the highest-priority node it is connected to in any
block, and the remaining graph is contracted again. Priorities are rehashed on each iteration, so long chains also
converge quickly.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.arrays import splitmix64_mix
from panelrates.operators.joins import Lookup
from panelrates.runtime import write_scratch
from panelrates.tasks import map_groups

EDGES_PER_BLOCK = 250_000


def connected_components(
    links: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``. Edges are two non-null long columns."""
    links = write_scratch(links.toDF("node", "component"), "links")
    labels = None
    for step in count():
        num_blocks = links.count() // links_per_block + 1
        blocks_df = links.withColumn(
            "block", F.pmod(F.xxhash64("node", "component"), F.lit(num_blocks))
        )
        local_df = map_groups(
            blocks_df,
            ["block"],
            partial(_find_local_components, step),
            "node long, component long, precedence long",
        )
        star_edges = write_scratch(local_df, "stars")
        if num_blocks == 1:
            final_df = star_edges.drop("precedence")
            return (
                final_df
                if labels is None
                else write_scratch(
                    _relabel_nodes(labels, "component", final_df), "components"
                )
            )
        roots = star_edges.groupBy("node").agg(
            F.min_by("component", "precedence").alias("component")
        )
        roots = write_scratch(roots, "components")
        labels = (
            roots
            if labels is None
            else write_scratch(_relabel_nodes(labels, "component", roots), "components")
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(star_edges.drop("precedence"), "node", roots),
            "component",
            roots,
        )
        links = write_scratch(
            contracted_df.filter(F.col("node") != F.col("component")).distinct(),
            "links",
        )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = Lookup.stored(labels.toDF(column, "new_name"), [column]).attach_to(df)
    return joined_df.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _find_local_components(step: int, links: pa.Table) -> pa.Table:
    nodes = np.concatenate([links["node"].to_numpy(), links["component"].to_numpy()])
    hashes = splitmix64_mix(splitmix64_mix(nodes) + np.uint64(step)).view(np.int64)
    priority, first_index, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(first_index))
    edges = inverse.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return pa.table(
        {
            "node": nodes[first_index],
            "component": nodes[first_index][roots],
            "precedence": priority[roots],
        }
    )
