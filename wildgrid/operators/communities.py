"""Community detection in a graph of places and members by optimising bipartite modularity (Barber 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.operators.graph import connected_components
from wildgrid.sources.scratch import materialise, materialise_with_metric


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each place a ``community``, identified by a place id, from distinct ``place``-``member`` edges.

    Also returns the place's ``degree`` and its number of ``links`` to members of the same community.

    Every place starts in its own community. Each member then moves to the community where its edge count most exceeds
    the expected count, and places do the same. Moves on one side are independent, so they run as a single aggregation.
    These moves alone converge to a local optimum of small communities, so after each round every community merges with
    its best candidate. Iteration stops when modularity improves by less than ``min_gain``.
    """
    edges, edge_count = materialise_with_metric(edges, F.count("*"))
    edge_count = max(edge_count, 1)
    place_degrees, member_degrees = (
        materialise(edges.groupBy(side).agg(F.count("*").alias("degree")))
        for side in ("place", "member")
    )
    assignments = place_degrees.withColumn("community", F.col("place"))
    best_places, best_score = None, 0.0
    while True:
        members = materialise(
            _best_communities(edges, assignments, "place", member_degrees, edge_count)
        )
        places, score = materialise_with_metric(
            _best_communities(edges, members, "member", place_degrees, edge_count),
            F.sum("surplus"),
        )
        if best_places is not None and score - best_score < min_gain * edge_count:
            return (places if score > best_score else best_places).drop("surplus")
        best_places, best_score = places, score
        merge_mapping = connected_components(
            _best_merge_candidates(edges, places, members, edge_count)
        ).toDF("community", "merged")
        assignments = places.join(merge_mapping, "community", "left").withColumn(
            "community", F.coalesce("merged", "community")
        )


def _best_merge_candidates(
    edges: DataFrame, places: DataFrame, members: DataFrame, edge_count: int
) -> DataFrame:
    """For each community ``a``, return the merge candidate ``b`` with the largest positive modularity gain, if any."""
    volumes = (
        places.selectExpr("community", "degree AS of_places", "0 AS of_members")
        .union(members.selectExpr("community", "0", "degree"))
        .groupBy("community")
        .agg(F.sum("of_places").cast("double"), F.sum("of_members").cast("double"))
    )
    return (
        edges.join(places.selectExpr("place", "community AS a"), "place")
        .join(members.selectExpr("member", "community AS b"), "member")
        .filter("a != b")
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .groupBy("a", "b")
        .agg(F.count("*").alias("links"))
        .join(volumes.toDF("a", "a_places", "a_members"), "a")
        .join(volumes.toDF("b", "b_places", "b_members"), "b")
        .withColumn(
            "shortfall",
            F.expr(
                f"(a_places * b_members + b_places * a_members) / {edge_count} - links"
            ),
        )
        .filter("shortfall < 0")
        .groupBy("a")
        .agg(F.min(F.struct("shortfall", "b"))["b"].alias("b"))
    )


def _best_communities(
    edges: DataFrame,
    fixed_assignments: DataFrame,
    fixed_side: str,
    degrees: DataFrame,
    edge_count: int,
) -> DataFrame:
    side = degrees.columns[0]
    volumes = fixed_assignments.groupBy("community").agg(
        F.sum("degree").alias("volume")
    )
    return (
        edges.join(fixed_assignments.select(fixed_side, "community"), fixed_side)
        .groupBy(side, "community")
        .agg(F.count("*").alias("links"))
        .join(volumes, "community")
        .join(degrees, side)
        .withColumn(
            "shortfall",
            F.col("degree") * (F.col("volume") / edge_count) - F.col("links"),
        )
        .groupBy(side, "degree")
        .agg(F.min(F.struct("shortfall", "community", "links")).alias("best"))
        .selectExpr(
            side, "degree", "best.community", "best.links", "-best.shortfall AS surplus"
        )
    )
