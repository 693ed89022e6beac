"""Jobs that analyse the connectivity of parcels, occurrences and rivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.operators.clusters import density_clusters
from wildgrid.operators.copies import distinct_shapes
from wildgrid.operators.crowds import HOP_COST, build_hop_edges, proximity_components
from wildgrid.operators.graph import find_nearest_sources, resolve_chains
from wildgrid.operators.rows import with_box, with_costly
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.scratch import materialise

STRICT_CATEGORIES = ("IA", "IB")


def protected_networks(
    spark: SparkSession, data_dir: str, max_gap: float = 1 / 512
) -> DataFrame:
    """Group parcels into connected networks, linking those that touch, overlap or are within ``max_gap`` degrees."""
    shapes, parcels = distinct_shapes(Inputs(spark, data_dir).parcels(), "parcel_id")
    components = proximity_components(shapes.toDF("node", "geom"), max_gap).toDF(
        "shape_id", "network_id"
    )
    members = materialise(parcels.join(components, "shape_id"))
    sizes = members.groupBy("network_id").agg(
        F.count("*").alias("parcels"), F.count_distinct("wdpa_id").alias("sites")
    )
    return members.join(sizes, "network_id").select(
        "parcel_id", "network_id", "parcels", "sites"
    )


def stepping_stones(
    spark: SparkSession, data_dir: str, max_hop: float = 1 / 64
) -> DataFrame:
    """Find each parcel's nearest strict reserve by hop count, where each hop spans at most ``max_hop`` degrees."""
    is_strict = F.coalesce(
        F.upper(F.trim("category")).isin(*STRICT_CATEGORIES), F.lit(False)
    ).alias("strict")
    located_parcels = with_box(Inputs(spark, data_dir).parcels("category")).select(
        "parcel_id",
        "geom",
        is_strict,
        F.floor("box.xmin").alias("west"),
        F.col("box.ymin").alias("south"),
    )
    shapes, parcels = distinct_shapes(located_parcels, "parcel_id", "strict")
    nodes = parcels.groupBy(F.col("shape_id").alias("node"), "west", "south").agg(
        F.expr("min(parcel_id) FILTER (WHERE strict) AS source")
    )
    nearest_sources = find_nearest_sources(
        nodes,
        build_hop_edges(shapes.toDF("node", "geom"), max_hop),
        locality=["west", "south"],
    )
    return parcels.join(
        nearest_sources.withColumnRenamed("node", "shape_id"), "shape_id", "left"
    ).selectExpr(
        "parcel_id",
        f"int(cost DIV {HOP_COST}) AS hops",
        "IF(strict, parcel_id, source) AS reserve_id",
    )


def occurrence_clusters(
    spark: SparkSession, data_dir: str, radius: float = 1 / 128, min_points: int = 5
) -> DataFrame:
    """Cluster each species' occurrences by density into subpopulations, treating isolated occurrences as noise."""
    occurrences = Inputs(spark, data_dir).sightings().filter("id_no IS NOT NULL")
    return density_clusters(occurrences, "occurrence_id", "id_no", radius, min_points)


def river_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each river reach downstream to its outlet, following the reach with the lowest id at each fork."""
    rivers = with_costly(
        Inputs(spark, data_dir).lines("river"), "vertices", geo.vertices("geom")
    )
    reaches = materialise(
        rivers.withColumn("weight", geo.length("geom")).selectExpr(
            "line_id AS node",
            "weight",
            "struct(vertices[0].x AS x, vertices[0].y AS y) AS head",
            "struct(element_at(vertices, -1).x AS x, element_at(vertices, -1).y AS y) AS mouth",
        )
    )
    # A closed reach starts at its own mouth, so keep the two lowest reach ids per junction to avoid a self-loop.
    first_reaches = reaches.groupBy("head").agg(F.min("node").alias("first"))
    junctions = (
        reaches.join(first_reaches, "head")
        .groupBy(F.col("head").alias("mouth"), "first")
        .agg(F.expr("min(node) FILTER (WHERE node != first) AS second"))
    )
    links = reaches.join(junctions, "mouth", "left").withColumn(
        "next", F.expr("IF(first = node, second, first)")
    )
    paths = resolve_chains(links)
    basins = paths.groupBy("end").agg(F.count("*").alias("basin_reaches"))
    return reaches.join(paths.join(basins, "end"), "node", "left").selectExpr(
        "node AS line_id",
        "end AS outlet_id",
        "int(hops) AS hops",
        "total AS downstream_deg",
        "basin_reaches",
    )
