"""Connected components of an edge list, using the large-star/small-star algorithm.

The algorithm (Kiveris et al., 2014) rewires edges until every component is a star. It uses only min
aggregations, which Spark partially aggregates before the shuffle, and joins, whose skewed keys it
splits, so no task has to hold a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from stridelake.sources.folders import checkpoint


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Return (node, root) for edges (node, other). Roots, the component minima, have no row."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "root"
    )
    edges = checkpoint(
        raw_edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = edges.join(_min_neighbours(edges), "node")
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_leaf, as_root)"
    )
    roles = endpoints.groupBy("node").agg(
        (F.sum("as_leaf") + F.max("as_root")).alias("roles")
    )
    return roles.filter(col("roles") > 1).count() == 0
