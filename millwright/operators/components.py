"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the component size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all
from millwright.operators.lookups import join_lookup, with_group_aggregates
from millwright.operators.staging import IterationStaging, stage_with_metrics


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes have no output row.

    Nodes may be of any orderable type, including structs.
    """
    node, root, neighbour, min_neighbour = map(
        F.col, ("node", "root", "neighbour", "least")
    )
    links = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    ).where(node != root)
    with IterationStaging(edges.sparkSession) as staging:
        while True:
            links = staging.carry(links.distinct()).frame
            forward_edges = links.select(node, root.alias("neighbour"))
            reverse_edges = links.select(root.alias("node"), node.alias("neighbour"))
            node_stats = stage_with_metrics(
                forward_edges.union(reverse_edges)
                .groupBy("node")
                .agg(*alias_all(least=F.min(neighbour), degree=F.count("*"))),
                unsettled=F.count_if((min_neighbour < node) & (F.col("degree") > 1)),
            )
            if not node_stats.metrics["unsettled"]:
                return links

            large_star = join_lookup(reverse_edges, node_stats, ["node"]).select(
                neighbour.alias("node"), F.least(node, min_neighbour).alias("root")
            )
            links = with_group_aggregates(
                large_star, ["node"], least=F.min(root)
            ).select(
                F.when(root == min_neighbour, node).otherwise(root).alias("node"),
                min_neighbour.alias("root"),
            )
