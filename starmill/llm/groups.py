"""Connected components and canonical row selection for duplicate groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import Lookup
from starmill.workspace import drop_staged, stage


def select_canonical_rows(df: DataFrame, key: str) -> DataFrame:
    """Return each key's ``group_size`` and its canonical row's ``first_id`` and ``first_row``.

    The canonical row has the smallest ``doc_id``. Null ids sort last, and ``content`` and ``row``
    break ties.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "content", "row")
    groups_df = df.groupBy(key).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return groups_df.selectExpr(
        key, "first.doc_id first_id", "first.row first_row", "group_size"
    )


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    return edges_df.where(src != dst).select(*endpoints).distinct()


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges ``a``, ``b`` to ``root``, its component's minimum.

    Each iteration hooks every node to its smallest neighbour, halves the resulting paths, and
    rewires the other edges to the hooks of their endpoints (Liu and Tarjan, 2019). The edge count
    never grows, the iteration count is logarithmic in the longest path, and the joins salt
    high-degree nodes.
    """
    edges_df = stage(_orient_edges(pairs_df, F.col("a"), F.col("b"))).frame
    while True:
        endpoints_df = edges_df.select(
            F.explode(F.array("child", "parent")).alias("node"), "parent"
        )
        node_lookup = Lookup.counted(
            endpoints_df.groupBy("node").agg(
                F.min("parent").alias("hook"), F.count("*").alias("degree")
            ),
            "node",
            size="degree",
            unsettled=F.count_if(F.expr("hook < node AND degree > 1")),
        )
        if not node_lookup.measures["unsettled"]:
            drop_staged(node_lookup.frame)
            return edges_df.toDF("node", "root")
        hooked_df = edges_df
        for endpoint in ("child", "parent"):
            hook_lookup = node_lookup.select("hook").renamed(
                node=endpoint, hook=f"{endpoint}_hook"
            )
            hooked_df = hook_lookup.shuffle_join(hooked_df)
        new_src = F.expr("if(parent = child_hook, child, child_hook)")
        next_edges_df = stage(
            _orient_edges(hooked_df, new_src, F.col("parent_hook"))
        ).frame
        drop_staged(edges_df, node_lookup.frame)
        edges_df = next_edges_df
