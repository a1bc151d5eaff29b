"""Connected components of sites linked by shared contacts.

The graph is bipartite: sites on one side, contact values on the other.
Components are found by minimum-label propagation with pointer jumping, all as
DataFrame joins and aggregations:

1. every contact takes the smallest label of its sites (grouped by contact);
2. every site takes the smallest label of its contacts and its own;
3. every site takes the label of its label (pointer jumping), which halves
   the remaining distance in each round.

Rounds repeat until no label changes.  Each round's labels are checkpointed
to the shared checkpoint folder, which cuts the lineage (the plan does not
grow with the number of rounds) and lets a lost executor recompute only the
last round.  Contacts listed by more than ``max_sites`` sites are dropped
before the first round, so no contact is a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest node) of every node.

    ``edges`` has (node, contact); ``nodes`` has (node).  Returns (node, label).
    """
    edges = edges.select("node", "contact").distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        contact_min = (
            edges.join(labels, "node")
            .groupBy("contact")
            .agg(F.min("label").alias("clabel"))
        )
        from_contacts = (
            edges.join(contact_min, "contact")
            .groupBy("node")
            .agg(F.min("clabel").alias("clabel"))
        )
        stepped = labels.join(from_contacts, "node", "left").select(
            "node", F.least("label", F.coalesce("clabel", "label")).alias("label")
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = stepped.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("hop", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def shared_contact_groups(sites: DataFrame, site_values: DataFrame, max_sites: int = 20) -> DataFrame:
    """Groups of sites that share contacts, directly or through others.

    ``sites`` has (website), every node; ``site_values`` has (website, value),
    every contact value each site lists.  Values listed by more than
    ``max_sites`` distinct sites are ignored; a site sharing nothing is a
    group of one.  Returns (website, group_site, size).
    """
    pairs = site_values.select("website", "value").distinct()
    usable = pairs.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_sites)
    edges = pairs.join(usable.select("value"), "value").select(
        F.col("website").alias("node"), F.col("value").alias("contact")
    )
    nodes = sites.select(F.col("website").alias("node")).distinct()
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("website"), F.col("label").alias("group_site"), "size"
    )
