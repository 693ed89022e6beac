"""Operators on position fixes: rows with ``tag_id``, ``fix_id``, ``fixed_at``, ``lon`` and ``lat``.

The number of fixes per tag is unbounded, so no operator sorts all of a tag's fixes. Fixes are sorted within time
buckets, and only the per-bucket summaries are sorted per tag.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.functions.measures import (
    EARTH_RADIUS_M,
    epoch_seconds,
    great_circle_m,
    period_index,
    utc_date,
)
from wildgrid.operators.aggregates import assemble_geometries
from wildgrid.operators.rows import prefix_columns
from wildgrid.sources.scratch import materialise

_AXES = ("x", "y", "z", "t")


def tracks(fixes: DataFrame, max_gap_s: int) -> DataFrame:
    """Build a linestring for each run of two or more fixes with no gap longer than ``max_gap_s``.

    M values are epoch seconds. The result includes ``track_no``, the number of ``fixes``, and the ``first`` and
    ``last`` fix as structs.
    """
    fix = F.struct("fixed_at", "fix_id", "lon", "lat")
    points = fixes.withColumns(
        {
            "period": period_index("fixed_at", max_gap_s),
            "geom": geo.point("lon", "lat", m=epoch_seconds("fixed_at")),
        }
    )
    endpoint_aggs = F.min(fix).alias("first"), F.max(fix).alias("last")
    period_keys = ["tag_id", "period"]
    periods = materialise(
        assemble_geometries(
            points,
            period_keys,
            ["fixed_at", "fix_id"],
            "multi",
            F.count("*").alias("fixes"),
            *endpoint_aggs,
        )
    )
    tag_window = Window.partitionBy("tag_id").orderBy("period")
    gap = F.unix_micros("first.fixed_at") - F.lag(F.unix_micros("last.fixed_at")).over(
        tag_window
    )
    track_numbers = (
        periods.withColumn("gap", gap)
        .withColumn(
            "run", F.count_if(F.col("gap") > max_gap_s * 10**6).over(tag_window)
        )
        .withColumn(
            "fixes_in_run", F.sum("fixes").over(Window.partitionBy("tag_id", "run"))
        )
        .filter("fixes_in_run > 1")
        .select(
            *period_keys,
            F.dense_rank()
            .over(Window.partitionBy("tag_id").orderBy("run"))
            .alias("track_no"),
        )
    )
    track_aggs = (
        F.sum("fixes").alias("fixes"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    numbered_periods = periods.join(track_numbers, period_keys)
    return assemble_geometries(
        numbered_periods, ["tag_id", "track_no"], ["period"], "linestring", *track_aggs
    )


def contacts(fixes: DataFrame, max_metres: float, max_seconds: int) -> DataFrame:
    """Find pairs of fixes from different tags that are close in space and time.

    The result has ``a_*`` (the lower tag id) and ``b_*`` columns, the distance in ``metres``, and the number of
    ``pairs`` each row represents, since coincident fixes are collapsed. Fixes are joined on buckets of Earth-centred
    Cartesian coordinates and time, which needs no special handling of the poles or the antimeridian.
    """
    search_radius = dict.fromkeys("xyz", max_metres + 0.001) | {
        "t": max_seconds + 0.001
    }
    positions = (
        fixes.groupBy("tag_id", "fixed_at", "lon", "lat")
        .agg(F.count("*").alias("fixes"))
        .selectExpr(
            "*",
            f"{EARTH_RADIUS_M}D * cos(radians(lat)) * cos(radians(lon)) AS x",
            f"{EARTH_RADIUS_M}D * cos(radians(lat)) * sin(radians(lon)) AS y",
            f"{EARTH_RADIUS_M}D * sin(radians(lat)) AS z",
            "unix_micros(fixed_at) / 1e6 AS t",
        )
    )

    def bucket_sql(axis: str, shift: int) -> str:
        return f"floor(({axis} + {shift * search_radius[axis]}D) / {4 * search_radius[axis]}D)"

    replicated = positions
    for axis in _AXES:
        replicated = replicated.withColumn(
            axis,
            F.expr(f"explode(sequence({bucket_sql(axis, -1)}, {bucket_sql(axis, 1)}))"),
        )
    bucketed = positions.withColumns(
        {axis: F.expr(bucket_sql(axis, 0)) for axis in _AXES}
    )
    return (
        prefix_columns(replicated, "a_", _AXES)
        .join(prefix_columns(bucketed, "b_", _AXES), list(_AXES))
        .filter("a_tag_id < b_tag_id")
        .filter(
            f"abs(unix_micros(a_fixed_at) - unix_micros(b_fixed_at)) <= {max_seconds * 10**6}"
        )
        .withColumn("metres", great_circle_m("a_lon", "a_lat", "b_lon", "b_lat"))
        .filter(F.col("metres") <= max_metres)
        .withColumn("pairs", F.col("a_fixes") * F.col("b_fixes"))
        .drop(*_AXES, "a_fixes", "b_fixes")
    )


def daily_stays(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes into stays: runs of consecutive fixes in one site within one UTC ``day``.

    Each fix must have a ``sites`` array listing the sites that contain it. ``left_at`` is null for a stay that includes
    the day's last fix. A day that starts outside all sites gets a stay with a null ``wdpa_id``, because its first fix
    may end a visit from an earlier day.
    """
    day_window = Window.partitionBy("tag_id", "day").orderBy("fixed_at", "fix_id")
    site_window = Window.partitionBy("tag_id", "day", "wdpa_id").orderBy("position")
    return (
        fixes.withColumn("day", utc_date("fixed_at"))
        .withColumns(
            {
                "position": F.row_number().over(day_window),
                "next_at": F.lead("fixed_at").over(day_window),
            }
        )
        .withColumn("wdpa_id", F.explode_outer("sites"))
        .filter("wdpa_id IS NOT NULL OR position = 1")
        .withColumn("run", F.col("position") - F.row_number().over(site_window))
        .groupBy("tag_id", "day", "wdpa_id", "run")
        .agg(
            F.min_by("fix_id", "position").alias("entry_fix_id"),
            F.min("fixed_at").alias("entered_at"),
            F.max_by("next_at", "position").alias("left_at"),
            F.count("*").alias("fixes"),
            (F.min("position") == 1).alias("opens_day"),
        )
        .drop("run")
    )


def merge_stays_into_visits(stays: DataFrame) -> DataFrame:
    """Merge daily stays into visits: maximal runs of consecutive fixes in one site.

    ``stays`` must contain all stays of every tag that appears in it.
    """
    tag_window = Window.partitionBy("tag_id").orderBy("day")
    days = (
        stays.filter("opens_day")
        .groupBy("tag_id", "day")
        .agg(F.min("entered_at").alias("opened_at"))
        .withColumns(
            {
                "next_day": F.lead("day").over(tag_window),
                "next_at": F.lead("opened_at").over(tag_window),
            }
        )
    )
    # A stay in the middle of a day is a complete visit and gets its own window partition, which leaves at most two
    # rows per day in the shared partition.
    standalone_key = F.expr("IF(opens_day OR left_at IS NULL, NULL, entry_fix_id)")
    site_window = Window.partitionBy("tag_id", "wdpa_id", "alone").orderBy(
        "entered_at", "entry_fix_id"
    )
    continuation_day = F.lag(F.expr("IF(left_at IS NULL, next_day, NULL)")).over(
        site_window
    )
    return (
        stays.filter("wdpa_id IS NOT NULL")
        .join(days, ["tag_id", "day"])
        .withColumn("alone", standalone_key)
        .withColumn(
            "continues", F.col("opens_day") & continuation_day.eqNullSafe(F.col("day"))
        )
        .withColumn("visit", F.count_if(~F.col("continues")).over(site_window))
        .groupBy("tag_id", "wdpa_id", "alone", "visit")
        .agg(
            F.min_by("entry_fix_id", "day").alias("entry_fix_id"),
            F.min("entered_at").alias("entered_at"),
            F.max_by(F.coalesce("left_at", "next_at"), "day").alias("left_at"),
            F.sum("fixes").alias("fixes"),
        )
        .drop("alone", "visit")
    )
