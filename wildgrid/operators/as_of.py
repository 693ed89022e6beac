"""As-of point-in-polygon join against polygons that change over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import boxes
from wildgrid.operators.joins import envelope_join, point_join
from wildgrid.operators.rows import with_box
from wildgrid.sources.scratch import materialise, materialise_with_metric


def point_join_as_of(
    versions: DataFrame,
    points: DataFrame,
    key: str,
    time_column: str,
    skew_threshold: int = 64,
) -> DataFrame:
    """Join each point to the polygon versions that contained it at its non-null ``time_column``.

    A key's versions are consecutive, each valid over ``[valid_from, valid_to)``; a null bound is open-ended.

    By default a point is joined to all versions at its location and then filtered by time. When a key has at least
    ``skew_threshold`` versions at one location, their time range is split into that many slots, and a point is joined
    only to the versions in its own slot.
    """
    output_columns = [
        name for name in versions.columns if name != "geom"
    ] + points.columns
    versions = materialise(
        with_box(versions).withColumn(
            "pile", F.expr(f"struct({key}, floor(box.xmin) AS x, floor(box.ymin) AS y)")
        )
    )
    version_seconds = F.unix_seconds(F.coalesce("valid_from", "valid_to"))
    version_groups = versions.groupBy("pile").agg(
        F.struct(
            F.count("*").alias("slots"),
            F.min(version_seconds).alias("first"),
            F.max(version_seconds).alias("last"),
        ).alias("span"),
        boxes.envelope_agg("box").alias("box"),
    )
    skewed_groups, skewed_count = materialise_with_metric(
        version_groups.filter(F.col("span.slots") >= skew_threshold), F.count("*")
    )
    versions = versions.drop("box")
    if skewed_count:
        unskewed_matches = point_join(
            versions.join(skewed_groups, "pile", "left_anti"), points
        ).select(*output_columns)
        matches = unskewed_matches.union(
            _join_by_time_slot(versions, points, skewed_groups, time_column).select(
                *output_columns
            )
        )
    else:
        matches = point_join(versions, points).select(*output_columns)
    return matches.filter(
        f"coalesce(valid_from <= {time_column}, true) AND coalesce({time_column} < valid_to, true)"
    )


def _join_by_time_slot(
    versions: DataFrame, points: DataFrame, skewed_groups: DataFrame, time_column: str
) -> DataFrame:
    def slot_sql(column: str, if_null: str = "first") -> str:
        seconds = f"greatest(span.first, least(coalesce(unix_seconds({column}), span.{if_null}), span.last))"
        return f"coalesce(floor(({seconds} - span.first) / (span.last - span.first + 1) * span.slots), 0)"

    candidate_points = envelope_join(
        skewed_groups, points.withColumn("box", boxes.from_point("lon", "lat"))
    )
    version_slots = f"explode(sequence({slot_sql('valid_from')}, {slot_sql('valid_to', if_null='last')}))"
    return point_join(
        versions.join(skewed_groups.drop("box"), "pile").withColumn(
            "slot", F.expr(version_slots)
        ),
        candidate_points.selectExpr(
            *points.columns, "pile", f"{slot_sql(time_column)} AS slot"
        ),
        on=["pile", "slot"],
    )
