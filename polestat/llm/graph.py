"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); a component is named by its smallest node.

    Each round gives both ends of a link, and the nodes that name their
    components so far, the smaller of the two names; then every node takes the
    name of the node it is named after. A few rounds suffice, also for long
    chains. Links with a null end are left out, repeated ones count once.
    """
    links = stored(links.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                   .distinct(), "links")
    names = stored(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
                   .select("node", F.col("node").alias("component")), "components")
    while True:
        of_src, of_dst = (names.select(F.col("node").alias(end), F.col("component").alias(f"{end}_name")) for end in ("src", "dst"))
        lower = stored(links.join(of_src, "src").join(of_dst, "dst").where("src_name <> dst_name")
                       .select(F.explode(F.array("src", "dst", "src_name", "dst_name")).alias("node"),
                               F.least("src_name", "dst_name").alias("component")), "components")
        if lower.isEmpty():
            return names
        names = stored(names.unionByName(lower).groupBy("node").agg(F.min("component").alias("component")), "components")
        of_name = names.select(F.col("node").alias("component"), F.col("component").alias("name"))
        names = stored(names.join(of_name, "component").select("node", F.col("name").alias("component")), "components")
