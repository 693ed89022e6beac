"""Spatiotemporal hot spot analysis using the Getis-Ord Gi* statistic (Ord and Getis 1995)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.sources.scratch import materialise

_BIN_COLUMNS = ("bin_x", "bin_y")
_BIN_MONTH_COLUMNS = (*_BIN_COLUMNS, "month")


def neighbourhood_scores(counts: DataFrame) -> DataFrame:
    """Compute Gi* scores from ``records`` counts keyed by ``bin_x``, ``bin_y`` and ``month``.

    Returns a row for every combination of observed bin and observed month, with its ``records``, its number of
    ``neighbours`` (rows within one step on all three axes, including itself), their total ``nearby_records`` and the
    ``z_score`` of that total, which is null where undefined.

    Only rows with records are exploded to their neighbours. The collected list of months is bounded by the date range.
    """
    counts = materialise(counts)
    bins = counts.select(*_BIN_COLUMNS).distinct()
    neighbour_counts = (
        _expand_to_neighbours(bins, *_BIN_COLUMNS)
        .groupBy(*_BIN_COLUMNS)
        .agg(F.count("*").alias("bins_around"))
    )
    bins = materialise(neighbour_counts.join(bins, list(_BIN_COLUMNS), "left_semi"))
    month_index = F.expr("year(month) * 12 + month(month) - 1")
    counts = counts.withColumn("month", month_index)
    sum_of_squares_expr = F.sum(
        F.col("records").cast("decimal(19, 0)") * F.col("records")
    )
    months, total, sum_of_squares = counts.agg(
        F.collect_set("month"), F.sum("records"), sum_of_squares_expr
    ).first()

    bin_month_count = bins.count() * len(months)
    observed_months = set(months)
    mean = total / bin_month_count if bin_month_count else 0.0
    stddev = (
        math.sqrt(bin_month_count * int(sum_of_squares) - total**2) / bin_month_count
        if bin_month_count
        else 0.0
    )
    adjacent_month_counts = [
        len(observed_months & {month - 1, month, month + 1}) for month in months
    ]
    calendar = F.arrays_zip(
        *(
            F.lit(values).cast("array<int>")
            for values in (months, adjacent_month_counts)
        )
    )
    own_records = F.expr(
        "sum(IF(month_step = 0 AND bin_x_step = 0 AND bin_y_step = 0, records, 0)) AS records"
    )
    neighbourhood_sums = (
        _expand_to_neighbours(counts, *_BIN_MONTH_COLUMNS)
        .groupBy(*_BIN_MONTH_COLUMNS)
        .agg(own_records, F.sum("records").alias("nearby_records"))
    )

    neighbourhood_size = F.col("neighbours").cast("double")
    standard_error = stddev * F.sqrt(
        F.try_divide(
            neighbourhood_size * (bin_month_count - neighbourhood_size),
            F.lit(bin_month_count - 1),
        )
    )
    z_score = F.try_divide(
        F.col("nearby_records") - neighbourhood_size * mean, standard_error
    )
    return (
        bins.select("*", F.inline(calendar).alias("month", "months_around"))
        .join(neighbourhood_sums, list(_BIN_MONTH_COLUMNS), "left")
        .fillna(0, ["records", "nearby_records"])
        .withColumn("neighbours", F.expr("int(bins_around * months_around)"))
        .withColumn(
            "month", F.expr("make_date(int(floor(month / 12)), pmod(month, 12) + 1, 1)")
        )
        .withColumn("z_score", F.when(F.abs(z_score) <= 1e-9, 0.0).otherwise(z_score))
        .select(
            *_BIN_MONTH_COLUMNS, "records", "neighbours", "nearby_records", "z_score"
        )
    )


def _expand_to_neighbours(df: DataFrame, *axes: str) -> DataFrame:
    """Explode each row to offsets -1, 0 and 1 along each axis, recording the offset as ``<axis>_step``."""
    for axis in axes:
        df = df.withColumn(f"{axis}_step", F.explode(F.lit([-1, 0, 1])))
        df = df.withColumn(axis, F.col(axis) + F.col(f"{axis}_step"))
    return df
