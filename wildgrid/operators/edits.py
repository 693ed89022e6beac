"""Process a parcel change data capture (CDC) feed with late, duplicate and out-of-order events.

Edits are applied in ``changed_at`` and then ``change_id`` order, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.functions.measures import utc_date


def is_upsert_or_delete() -> Column:
    """Return whether a change is an upsert or a delete. Other change kinds are no-ops."""
    return F.col("change_kind").isin("upsert", "delete")


def get_latest_edits(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest upsert or delete for each parcel and ``extra_keys`` combination.

    Uses an aggregation so that frequently edited parcels are reduced map-side, before the shuffle.
    """
    value_columns = [
        name for name in changes.columns if name not in ("parcel_id", *extra_keys)
    ]
    latest_edit = F.max_by(
        F.struct(*value_columns), F.struct("changed_at", "change_id")
    )
    deduplicated = (
        changes.filter(is_upsert_or_delete())
        .groupBy("parcel_id", *extra_keys)
        .agg(latest_edit.alias("edit"))
    )
    return deduplicated.select("parcel_id", *extra_keys, "edit.*")


def build_parcel_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each parcel's SCD Type 2 geometry history.

    Each version is valid over ``[valid_from, valid_to)``; a null bound is open-ended.

    The next edit is looked up first within the same day and then across the parcel's edit days, so no window partition
    has to hold a parcel's entire edit history.
    """
    edits = get_latest_edits(changes, "changed_at").withColumn(
        "day", utc_date("changed_at")
    )
    edit_days = (
        changes.filter(is_upsert_or_delete())
        .groupBy("parcel_id", utc_date("changed_at").alias("day"))
        .agg(F.min("changed_at").alias("first_at"))
    )
    next_day_first_edit = F.lead("first_at").over(
        Window.partitionBy("parcel_id").orderBy("day")
    )
    same_day_next_edit = F.lead("changed_at").over(
        Window.partitionBy("parcel_id", "day").orderBy("changed_at")
    )
    edited_versions = (
        edits.withColumn("same_day", same_day_next_edit)
        .filter("change_kind = 'upsert'")
        .join(
            edit_days.withColumn("next_day", next_day_first_edit), ["parcel_id", "day"]
        )
        .withColumns(
            {
                "valid_from": F.col("changed_at"),
                "valid_to": F.coalesce("same_day", "next_day"),
            }
        )
        .select("parcel_id", "wdpa_id", "change_id", "geom", "valid_from", "valid_to")
    )
    first_edits = edit_days.groupBy("parcel_id").agg(
        F.min("first_at").alias("valid_to")
    )
    initial_versions = snapshot.select("parcel_id", "wdpa_id", "geom").join(
        first_edits, "parcel_id", "left"
    )
    return edited_versions.unionByName(initial_versions, allowMissingColumns=True)
