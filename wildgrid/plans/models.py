"""Jobs that fit models to the layers: threat status, habitat suitability and biogeographic regions."""

import functools
import math
import operator

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.functions import quadkeys
from wildgrid.functions.measures import EARTH_RADIUS_M, is_finite, on_globe
from wildgrid.operators.communities import detect_communities
from wildgrid.plans.inputs import (
    NOT_THREATENED_CATEGORIES,
    THREATENED_CATEGORIES,
    Inputs,
)
from wildgrid.plans.species import species_presence
from wildgrid.sources.scratch import materialise
from wildgrid.sources.workspace import Workspace

_TAXON_CLASSES = ("bird", "mammal", "amphibian", "reptile")

_TILE_ZOOM, _BLOCK_ZOOM = 13, 10
_MIN_OCCUPIED_TILES = 10
_HABITAT_FEATURES = ("tree_cover_pct", "elevation_m", "rainfall_mm")

# Prior strength for a species' niche: the number of pseudo-observations distributed like the nearby tiles.
_PRIOR_TILES = 1.0


def threat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a threat classifier on range size and body traits, and score all species, including unassessed ones.

    Every fifth assessed species is held out as ``test``. The logistic regression model is saved, then reloaded for
    scoring.
    """
    species = materialise(_threat_features(Inputs(spark, data_dir)))
    output_columns = ("id_no", "range_deg2", "label", "split")
    feature_columns = [name for name in species.columns if name not in output_columns]
    train = species.filter("split = 'train'").select(
        *feature_columns, "label", F.lit(1.0).alias("weight")
    )
    # Add a half-weight row of feature means per label, so the fit is defined even if a label has no training rows.
    feature_means = train.agg(
        *(F.coalesce(F.avg(name), F.lit(0.0)) for name in feature_columns)
    )
    train = materialise(
        train.union(feature_means.selectExpr("*", "explode(array(0, 1))", "0.5D"))
    )
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="probability",
        regParam=0.002,
    )
    model = estimator.fit(assembler.transform(train))
    workspace = Workspace.for_input(spark, data_dir)
    model_path = workspace.replace_files(
        "threat_model", model.save, {"features": " ".join(feature_columns)}
    )
    predictions = GeneralizedLinearRegressionModel.load(model_path).transform(
        assembler.transform(species)
    )
    return predictions.select(*output_columns, "probability")


def habitat_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the tiles near each well-recorded species' occurrences by their similarity to its occupied tiles.

    Each species gets a Gaussian naive Bayes model of tree cover, elevation and rainfall that compares its occupied
    tiles with all nearby tiles. This needs only means and variances, so one aggregation fits all models, regardless of
    the number of tiles per species. Tiles whose quadkey ends in 3 are held out as ``test``.
    """
    candidate_tiles = materialise(_candidate_tiles_by_species(Inputs(spark, data_dir)))
    moments = [
        F.expr(
            f"{statistic}({name}) FILTER (WHERE {condition}) AS {prefix}_{statistic}_{name}"
        )
        for name in _HABITAT_FEATURES
        for prefix, condition in (("used", "occupied"), ("nearby", "true"))
        for statistic in ("avg", "var_pop")
    ]
    models = (
        candidate_tiles.filter("split = 'train'")
        .groupBy("id_no")
        .agg(
            F.count_if("occupied").alias("used"), F.count("*").alias("nearby"), *moments
        )
    )
    log_prevalence = F.expr("ln((used + 0.5D) / (nearby + 1D))")
    log_rate = functools.reduce(
        operator.add, map(_log_likelihood_ratio, _HABITAT_FEATURES), log_prevalence
    )
    score = 1 / (1 + F.exp(-log_rate))
    return candidate_tiles.join(models, "id_no", "left").select(
        "id_no",
        "quadkey",
        "occupied",
        "split",
        F.coalesce(score, F.lit(0.5)).alias("score"),
    )


def bioregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster one-degree cells into biogeographic regions that share more species than expected by chance.

    Regions are communities in the bipartite species-cell graph, so their number is determined by the data, and cells
    with unrelated faunas are never grouped together. ``region`` is an arbitrary label. ``species`` is a cell's species
    count, and ``typical_share`` is the fraction of them assigned to the cell's region, which is low in transition zones.
    """
    cell_id = F.expr("(cell_x + 180) * 180L + cell_y + 90 AS place")
    presence = species_presence(Inputs(spark, data_dir)).select(
        cell_id, F.col("id_no").alias("member")
    )
    return detect_communities(presence).selectExpr(
        "int(place DIV 180 - 180) AS cell_x",
        "int(place % 180 - 90) AS cell_y",
        "int(community) AS region",
        "degree AS species",
        "links / degree AS typical_share",
    )


def _threat_features(inputs: Inputs) -> DataFrame:
    area_aggs = F.sum(geo.area("geom")).alias("range_deg2"), F.sum(
        geo.sphere_km2("geom")
    ).alias("km2")
    ranges = (
        inputs.range_cells()
        .groupBy("id_no")
        .agg(*area_aggs, F.count("*").alias("cells"))
    )
    label = F.when(F.col("threat").isin(*THREATENED_CATEGORIES), 1).when(
        F.col("threat").isin(*NOT_THREATENED_CATEGORIES), 0
    )
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("id_no") % 5 == 0, "test")
        .otherwise("train")
    )
    log_mass = F.when(is_finite("body_mass_g"), F.log("body_mass_g"))
    log_elevation_span = F.log1p(
        F.abs(F.col("elev_max_m").cast("double") - F.col("elev_min_m"))
    )
    features = {
        "log_range": F.log(F.col("range_deg2") + 1e-12),
        "log_cells": F.log("cells"),
        "mean_cos_latitude": F.try_divide("km2", "range_deg2")
        / math.radians(EARTH_RADIUS_M / 1000) ** 2,
        "log_mass": log_mass,
        "mass_unknown": log_mass.isNull(),
        "log_elevation_span": log_elevation_span,
        "elevation_span_unknown": log_elevation_span.isNull(),
    } | {f"is_{name}": F.col("taxon_class") == name for name in _TAXON_CLASSES}
    numeric_features = (
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    )
    species = inputs.table("taxa").join(ranges, "id_no")
    return species.select(
        "id_no",
        "range_deg2",
        label.alias("label"),
        split.alias("split"),
        *numeric_features,
    )


def _candidate_tiles_by_species(inputs: Inputs) -> DataFrame:
    """Return all tiles with complete features in the blocks where each well-recorded species occurs, ``occupied`` or not."""
    tiles = materialise(
        inputs.table("cover_tiles")
        .filter(
            f"{quadkeys.is_quadkey_sql('quadkey')} AND length(quadkey) = {_TILE_ZOOM}"
        )
        .filter(
            "tree_cover_pct BETWEEN 0 AND 100 AND elevation_m IS NOT NULL AND rainfall_mm IS NOT NULL"
        )
        .groupBy("quadkey")
        .agg(*(F.max(name).cast("double").alias(name) for name in _HABITAT_FEATURES))
        .withColumn("block", F.left("quadkey", F.lit(_BLOCK_ZOOM)))
    )
    # A block has 64 tiles, which bounds the size of each collected list.
    blocks = materialise(
        inputs.table("occurrences")
        .filter(on_globe() & F.isnotnull("id_no"))
        .select("id_no", quadkeys.quadkey_at("lon", "lat", _TILE_ZOOM).alias("quadkey"))
        .distinct()
        .join(tiles, "quadkey")
        .groupBy("id_no", "block")
        .agg(F.collect_list("quadkey").alias("seen_in"))
    )
    occupied_counts = blocks.groupBy("id_no").agg(
        F.sum(F.size("seen_in")).alias("tiles")
    )
    return (
        blocks.join(
            occupied_counts.filter(F.col("tiles") >= _MIN_OCCUPIED_TILES),
            "id_no",
            "left_semi",
        )
        .join(tiles, "block")
        .withColumn("occupied", F.expr("array_contains(seen_in, quadkey)"))
        .selectExpr(
            "id_no",
            "quadkey",
            *_HABITAT_FEATURES,
            "occupied",
            "IF(quadkey LIKE '%3', 'test', 'train') AS split",
        )
    )


def _log_likelihood_ratio(name: str) -> Column:
    """Return the log-likelihood ratio of a feature value under a species' occupied tiles versus all nearby tiles."""
    weight = f"used / (used + {_PRIOR_TILES}D)"
    nearby_mean = f"nearby_avg_{name}"
    nearby_variance = f"(nearby_var_pop_{name} + 1)"
    mean = f"({weight} * coalesce(used_avg_{name}, 0) + (1 - {weight}) * {nearby_mean})"
    variance = f"({weight} * (coalesce(used_var_pop_{name}, 0) + 1) + (1 - {weight}) * {nearby_variance})"
    return F.expr(
        f"(ln({nearby_variance} / {variance})"
        f" + pow({name} - {nearby_mean}, 2) / {nearby_variance} - pow({name} - {mean}, 2) / {variance}) / 2"
    )
