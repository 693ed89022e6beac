"""Split large candidate groups by their rarest shingles without separating any similar pair of texts.

Pages built from one template overlap enough to be candidates, but usually not enough to be near duplicates. Two texts
can overlap only in their rarest shared shingle and in more frequent ones, so each text's remaining weight from that
shingle onwards bounds their similarity (the positional filter of Xiao, Wang, Lin and Yu 2008). The bound is checked
against the best-case match for each shingle, so candidate pairs are never enumerated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.llm.frames import prepare_lookup_table
from wildgrid.operators.graph import connected_components
from wildgrid.sources.scratch import materialise


def split_by_rare_shingles(
    members: DataFrame, shingles: Column, threshold: float
) -> DataFrame:
    """Assign a new ``group`` to each ``node`` that may be similar to a member of its group with a different ``label``.

    ``shingles`` is an array of structs holding each ``shingle``, its ``weight`` and the member's ``total`` weight. The
    most representative member of each new group, which is the likeliest source of the others, is flagged ``central``.
    """
    prefixes = materialise(_prefix_shingles(members, shingles, threshold))
    shingle_bounds = prefixes.groupBy("shingle").agg(
        F.min("need").alias("least_need"),
        F.max("spare").alias("most_spare"),
        F.min("node").alias("hub"),
        _has_multiple_labels(),
    )
    candidates = prefixes.join(
        prepare_lookup_table(shingle_bounds.filter("bridges")), "shingle"
    )
    candidates = candidates.filter(
        "spare >= least_need AND most_spare >= need AND node != hub"
    )
    components = connected_components(
        candidates.selectExpr("node AS a", "hub AS b").distinct()
    )

    components = materialise(
        components.join(
            prefixes.groupBy("node").agg(F.max("typical").alias("typical")), "node"
        )
    )
    centres = components.groupBy("component").agg(
        F.max(F.struct("typical", "node")).node.alias("centre")
    )
    with_centres = components.join(prepare_lookup_table(centres), "component")
    return with_centres.selectExpr(
        "node", "component AS group", "node = centre AS central"
    )


def _has_multiple_labels() -> Column:
    return (F.min("label") != F.max("label")).alias("bridges")


def _prefix_shingles(
    members: DataFrame, shingles: Column, threshold: float
) -> DataFrame:
    """Return each member's prefix: the shingles that could be the rarest one it shares with a similar member.

    Two texts are similar if their overlap is at least the sum of their ``need`` values. ``spare`` is a text's remaining
    weight minus its own ``need``. It must cover the other text's ``need``, which is at least ``threshold`` times its own.
    """
    required_overlap = F.col("total") * (threshold / (1 + threshold) - 1e-9)
    postings = members.select("group", "node", "label", F.inline(shingles))
    postings = postings.withColumns(
        {"shingle": F.xxhash64("group", "shingle"), "need": required_overlap}
    )
    doc_freqs = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("spread"), _has_multiple_labels())
        .filter("bridges")
    )

    node_window = Window.partitionBy("node")
    slack = F.sum("weight").over(
        node_window.orderBy(F.desc("spread"), "shingle")
    ) - F.col("need")
    centrality = F.sum(F.col("weight") * F.col("spread")).over(node_window) / F.col(
        "need"
    )
    shared_postings = postings.join(prepare_lookup_table(doc_freqs), "shingle")
    scored = shared_postings.select(
        "node",
        "label",
        "shingle",
        "need",
        slack.alias("spare"),
        centrality.alias("typical"),
    )
    return scored.filter(F.col("spare") >= threshold * F.col("need"))
