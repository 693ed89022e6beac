"""Export and import layers as compressed files in common interchange formats.

``wkb`` is Parquet with a binary column. The others are gzipped JSON, one feature per line: plain attributes with a
``wkt`` field, GeoJSON Features, or Esri JSON features. JSON distinguishes null from empty strings and escapes newlines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wildgrid.functions import geometry as geo
from wildgrid.sources.catalog import compressed_sink

FORMATS = ("wkb", "wkt", "geojson", "esri_json")

_FEATURE_TEMPLATES = {
    "geojson": '{"type":"Feature","properties":%s,"geometry":%s}',
    "esri_json": '{"attributes":%s,"geometry":%s}',
}


def export_layer(layer_df: DataFrame, path: str, encoding: str) -> None:
    """Write a layer with full coordinate precision. The output directory must not already exist."""
    _validate_format(encoding)
    if encoding == "wkb":
        compressed_sink(layer_df, path, "parquet")
    elif encoding == "wkt":
        wkt_df = layer_df.withColumn("wkt", geo.as_wkt("geom")).drop("geom")
        compressed_sink(wkt_df, path, "json", "gzip", ignoreNullFields="false")
    else:
        attributes_json = F.to_json(
            F.struct(*layer_df.drop("geom").columns), {"ignoreNullFields": "false"}
        )
        geometry_json = (
            geo.as_geojson("geom")
            if encoding == "geojson"
            else geo.as_esri_json("geom")
        )
        features_df = layer_df.select(
            F.format_string(
                _FEATURE_TEMPLATES[encoding], attributes_json, geometry_json
            )
        )
        compressed_sink(features_df, path, "text", "gzip")


def import_layer(
    spark: SparkSession, path: str, encoding: str, attr_schema: StructType
) -> DataFrame:
    """Read a layer written by ``export_layer``, given the schema of all columns except ``geom``."""
    _validate_format(encoding)
    if encoding == "wkb":
        return spark.read.schema(
            StructType(list(attr_schema)).add("geom", "binary")
        ).parquet(path)
    if encoding == "wkt":
        wkt_df = spark.read.json(
            path, StructType(list(attr_schema)).add("wkt", "string"), mode="FAILFAST"
        )
        return wkt_df.select(*attr_schema.names, geo.from_wkt("wkt").alias("geom"))
    attr_col, parse = (
        ("properties", geo.from_geojson)
        if encoding == "geojson"
        else ("attributes", geo.from_esri_json)
    )
    df = spark.read.json(
        path,
        StructType().add(attr_col, attr_schema).add("geometry", "string"),
        mode="FAILFAST",
    )
    return df.select(f"{attr_col}.*", parse("geometry").alias("geom"))


def _validate_format(encoding: str) -> None:
    if encoding not in FORMATS:
        raise ValueError(
            f"unknown format {encoding!r}; use one of {', '.join(FORMATS)}"
        )
