"""Connected components for skewed graphs with very high-degree nodes.

Implements the alternating large-star/small-star algorithm from Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected components in MapReduce and beyond" (2014). The edge count
never increases, and each component converges to a star around its smallest node in a number of
iterations logarithmic in the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, when

from mixfacts.llm.groups import join_groups, aggregate_groups
from mixfacts.sources.scratch import stage


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` must have two columns of the same orderable type. Self-loops, duplicate edges and
    edges with a null endpoint are ignored.
    """
    high, low = col("high"), col("low")
    endpoints = greatest(*edges_df.columns).alias("high"), least(
        *edges_df.columns
    ).alias("low")
    edges = stage(edges_df.select(*endpoints).filter(high != low).distinct())
    degree_sum = 2 * edges.count()
    while True:
        # Find the minimum of each node and its neighbours.
        exploded = edges.select(explode(array(high, low)).alias("node"), low)
        nodes = stage(aggregate_groups(exploded, "node", lowest=F.min(low)))
        lowest = col("lowest")
        if nodes.filter((lowest < col("node")) & (col("group_size") > 1)).isEmpty():
            return edges.select(high.alias("node"), low.alias("root"))

        # Large-star: connect each node's larger neighbours to that minimum.
        joined = join_groups(
            edges.withColumnRenamed("low", "node"), nodes, "node", degree_sum
        )
        edges = stage(joined.select(high, lowest.alias("low")))

        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        minimums = aggregate_groups(edges, "high", lowest=F.min(low))
        rewired = when(low == lowest, high).otherwise(low).alias("high"), lowest.alias(
            "low"
        )
        edges = stage(
            join_groups(edges, minimums, "high", degree_sum).select(*rewired).distinct()
        )
