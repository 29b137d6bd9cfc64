"""A prefix filter (Xiao, Wang, Lin and Yu, WWW 2008) that connects all similar sets without enumerating their pairs.

When elements are globally ordered by ascending frequency, the first element shared by two similar sets falls within
a prefix of both. Very frequent passages sort last, so they only connect sets that contain little else.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import join_narrow_table
from skyledger.session import materialize_as_parquet


def _explode_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``element`` that could be the first one a ``node`` of the given ``size`` shares with a similar set.

    The overlap is then limited to that element and those after it, which gives an upper bound, ``reach``, on the size
    of the other set.
    """
    node_elements = sets.select(
        "node",
        F.size("elements").cast("long").alias("size"),
        F.explode("elements").alias("element"),
    )
    shared_element_counts = materialize_as_parquet(
        node_elements.groupBy("element").count().filter(F.col("count") > 1)
    )
    return (
        join_narrow_table(node_elements, shared_element_counts, "element")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "element")), asc=False)[
                "element"
            ].alias("commonest_first")
        )
        .select(
            "node", "size", F.posexplode("commonest_first").alias("commoner", "element")
        )
        .withColumn(
            "reach",
            F.floor((100 + percent) * (F.col("commoner").cast("long") + 1) / percent)
            - F.col("size"),
        )
        .filter(100 * F.col("reach") >= percent * F.col("size"))
        .drop("commoner")
    )


def find_similarity_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges (``one``, ``other``) that transitively connect all sets with Jaccard similarity >= ``percent``.

    ``sets`` must be a materialized table with a unique ``node`` and its distinct ``elements``. Sets below the
    threshold may also be connected. Nodes that share a prefix element are linked to a single hub, so the number of
    edges grows linearly with the size of the group.
    """
    prefixes = materialize_as_parquet(_explode_prefixes(sets, percent))
    # The smaller set of a similar pair always satisfies reach >= size.
    hubs = materialize_as_parquet(
        prefixes.filter(F.col("reach") >= F.col("size"))
        .groupBy("element")
        .agg(
            F.min("node").alias("hub"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
        )
    )
    within_size_bounds = (F.col("reach") >= F.col("smallest")) & (
        F.col("size") <= F.col("furthest")
    )
    hub_edges = join_narrow_table(prefixes, hubs, "element").filter(
        within_size_bounds & (F.col("node") != F.col("hub"))
    )
    return hub_edges.select(
        F.col("hub").alias("one"), F.col("node").alias("other")
    ).distinct()
