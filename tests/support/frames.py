"""Helpers for building small DataFrames from Python rows."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.shapes import Shape
from wildgrid.sources.tables import SCHEMAS, table_path


def create_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    serialised_rows = (
        [value.wkb() if isinstance(value, Shape) else value for value in row]
        for row in rows
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in serialised_rows], schema
    )


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows, serialising ``Shape`` values to WKB."""
    return spark.createDataFrame(
        create_arrow_table(to_arrow_schema(StructType.fromDDL(schema)), rows)
    )


def write_table(spark: SparkSession, directory, table_name: str, rows) -> None:
    create_dataframe(spark, SCHEMAS[table_name], rows).write.parquet(
        table_path(directory, table_name)
    )


def layer(spark: SparkSession, id_column: str, shapes) -> DataFrame:
    """Create a DataFrame of geometries with zero-based sequential IDs in ``id_column``."""
    return create_dataframe(
        spark, f"{id_column} bigint, geom binary", enumerate(shapes)
    )


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
