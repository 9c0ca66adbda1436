"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from halfstar.operators.joins import Keyed, join_lookups
from halfstar.session import estimate_num_partitions
from halfstar.sources.scratch import stage

_MIN_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node of the edges `(a, b)`. A component's root is its smallest node.

    Each round hooks every node to its smallest neighbour, flattens the resulting trees into stars by
    pointer jumping, and contracts the stars. The number of nodes with edges at least halves every two rounds.
    To handle skew, high-degree nodes are pre-aggregated before each shuffle and salted in each join.
    """
    edges = edges.where(col("a") != col("b"))
    n_edges = edges.count()
    n_partitions = estimate_num_partitions(
        edges.sparkSession, n_edges, _MIN_EDGES_PER_TASK
    )

    def follow_pointers(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
        """Replace each node in `column` with its parent, if any, and flag the updated rows in `moved`."""
        targets = pointers.select(
            col("node").alias(column), col("root").alias("target")
        )
        joined = join_lookups(rows, Keyed.numeric(targets, column, max_rows=n_edges))
        updates = {
            column: coalesce("target", column),
            "moved": col("target").isNotNull(),
        }
        return joined.withColumns(updates).drop("target")

    roots = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("root")
        )
        pointers = stage(parents.withColumn("moved", lit(True)).coalesce(n_partitions))
        while not pointers.where("moved").isEmpty():
            pointers = stage(
                follow_pointers(pointers, "root", pointers).coalesce(n_partitions)
            )
        roots = stage(
            follow_pointers(roots, "root", pointers)
            .unionByName(pointers)
            .drop("moved")
            .coalesce(n_partitions)
        )
        contracted = follow_pointers(
            follow_pointers(edges, "a", pointers), "b", pointers
        ).select("a", "b")
        edges = stage(
            contracted.where(col("a") != col("b")).distinct().coalesce(n_partitions)
        )
    return roots
