"""Compute the connected components of an edge list by iterative hooking and contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.stored import stored
from footfall.plans.bounded import lookup_join


class ConnectedComponents:
    """Disjoint sets of integer nodes, merged as edges are added. Each set is identified by its root node.

    Every step is checkpointed, and only counts are collected to the driver.
    """

    def __init__(self):
        self._rounds = []

    def hook(self, parents: DataFrame) -> None:
        """Merge components by pointer jumping over a forest of (root, parent root) pairs, one parent per root."""
        pointers, n_nodes = stored(parents.toDF("_node", "_root"))
        changed = n_nodes > 0
        while changed:
            paths = pointers.selectExpr("_node AS node", "_root AS old", "_root AS new")
            updated_df, _ = stored(_remap_to_roots(paths, "new", pointers, n_nodes))
            pointers = updated_df.selectExpr("node AS _node", "new AS _root")
            changed = not updated_df.filter("new != old").isEmpty()
        self._rounds.append((pointers, n_nodes))

    def link(self, edges: DataFrame) -> None:
        """Merge components connected by arbitrary undirected edges between roots.

        Each round hooks every node to its minimum neighbour, if smaller. Two rounds at least halve the node count.
        """
        edges = edges.toDF("one", "other")
        while True:
            edges = edges.filter("one != other").selectExpr(
                "greatest(one, other) AS one", "least(one, other) AS other"
            )
            edges, n_edges = stored(edges.distinct())
            if not n_edges:
                return
            self.hook(edges.groupBy("one").agg(F.min("other")))
            edges = _remap_to_roots(
                _remap_to_roots(edges, "one", *self._rounds[-1]),
                "other",
                *self._rounds[-1]
            )

    def with_root(self, df: DataFrame, node_column: str, root_column: str) -> DataFrame:
        """Add the root of each node in ``node_column`` as ``root_column``. An isolated node is its own root."""
        df = df.withColumn(root_column, F.col(node_column))
        for roots, n_nodes in self._rounds:
            df = _remap_to_roots(df, root_column, roots, n_nodes)
        return df


def _remap_to_roots(
    df: DataFrame, node_column: str, roots: DataFrame, n_nodes: int
) -> DataFrame:
    joined_df = lookup_join(
        df,
        roots.withColumnRenamed("_node", node_column),
        n_nodes,
        [node_column],
        "left",
    )
    return joined_df.withColumn(node_column, F.coalesce("_root", node_column)).select(
        *df.columns
    )
