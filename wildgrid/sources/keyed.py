"""Merge-on-read tables whose upsert cost scales with the size of the update rather than the table.

Each upsert adds one small Parquet partition containing the new rows and tombstones for any other keys to delete. Reads
filter out superseded rows. Files are sorted by key, so lookups can skip pages that contain none of the requested keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.sources.scratch import materialise
from wildgrid.sources.workspace import Workspace

_MAX_UPDATES = 12
_KEY_RANGE_COUNT = 32
_MAX_BROADCAST_KEYS = 200_000
_MAX_BROADCAST_MARKER_BYTES = 4 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A table with any number of rows per ``key``. The first key column must be an ID or a date."""

    workspace: Workspace
    name: str
    key: Sequence[str]

    def exists(self) -> bool:
        return self.workspace.properties(self.name) is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed, which can happen when a stream restarts."""
        last_batch_id = (self.workspace.properties(self.name) or {}).get("batch_id")
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(self) -> DataFrame:
        return self._current(F.lit(True))

    def read_from(self, lower_bound: object) -> DataFrame:
        """Return the rows whose first key column is at least ``lower_bound``."""
        return self._current(F.col(self.key[0]) >= F.lit(lower_bound))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df``, which must include the first key column and should be materialised."""
        ranges, num_keys = _compute_key_ranges(keys_df, self.key[0])
        return _filter_by_keys(
            self._current(_in_key_ranges(self.key[0], ranges)),
            keys_df,
            "left_semi",
            num_keys <= _MAX_BROADCAST_KEYS,
        )

    def put(
        self,
        df: DataFrame,
        also_replacing: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically upsert ``df``, replacing all existing rows for its keys and for the keys in ``also_replacing``."""
        properties = {"key": " ".join(self.key), "batch_id": batch_id}
        stored_properties = self.workspace.properties(self.name)
        if (
            stored_properties is not None
            and stored_properties["key"] != properties["key"]
        ):
            raise ValueError(
                f"{self.name} is keyed by {stored_properties['key']}, not by {properties['key']}"
            )
        update_ids = (
            [] if stored_properties is None else self.workspace.partitions(self.name)
        )
        update_df = df.withColumn("_marker", F.lit(False))
        if update_ids and also_replacing is not None:
            tombstones_df = also_replacing.select(
                *self.key, F.lit(True).alias("_marker")
            )
            update_df = update_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(update_df, max(update_ids, default=-1) + 1, [], properties)
        if len(update_ids) >= _MAX_UPDATES:
            self._compact(properties)

    def absorb(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Idempotently merge a micro-batch, using ``combine`` to reduce the existing and new rows for each key."""
        if not self.has_batch(batch_id):
            df = materialise(combine(df), self.workspace.spark)
            if self.exists():
                df = combine(self.rows_for(df.select(*self.key)).unionByName(df))
            self.put(df, batch_id=batch_id)

    def _current(self, predicate: Column) -> DataFrame:
        return (
            self._resolved(self.workspace.partitions(self.name), predicate)
            .filter("NOT _marker")
            .drop("_marker")
        )

    def _resolved(self, update_ids: list[int], predicate: Column) -> DataFrame:
        """Return the latest rows and tombstones for each key across the given updates."""
        df = self.workspace.read(self.name, update_ids).filter(predicate)
        if later_ids := update_ids[1:]:
            latest_df = (
                self.workspace.read(self.name, later_ids)
                .filter(predicate)
                .groupBy(*self.key)
            )
            latest_df = latest_df.agg(F.max("_update").alias("_replaced_in"))
            can_broadcast = (
                self.workspace.size(self.name, later_ids) <= _MAX_BROADCAST_MARKER_BYTES
            )
            df = _filter_by_keys(
                df,
                latest_df,
                "left_anti",
                can_broadcast,
                F.col("_update") < F.col("_replaced_in"),
            )
        return df.drop("_update")

    def _compact(self, properties: dict) -> None:
        """Merge the two latest updates, plus each preceding one that is at most twice the size accumulated so far.

        Each row is therefore rewritten a logarithmic number of times, and the large base partition only rarely.
        """
        *older_ids, latest_id = self.workspace.partitions(self.name)
        merge_ids = [older_ids.pop(), latest_id]
        while older_ids and self.workspace.size(
            self.name, older_ids[-1:]
        ) <= 2 * self.workspace.size(self.name, merge_ids):
            merge_ids.insert(0, older_ids.pop())
        merged_df = self._resolved(merge_ids, F.lit(True))
        self._add(
            merged_df if older_ids else merged_df.filter("NOT _marker"),
            latest_id + 1,
            merge_ids,
            properties,
        )

    def _add(
        self, df: DataFrame, update_id: int, replaced_ids: list[int], properties: dict
    ) -> None:
        df = (
            df.withColumn("_update", F.lit(update_id))
            .hint("rebalance")
            .sortWithinPartitions(*self.key)
        )
        self.workspace.put_partition(self.name, update_id, df, replaced_ids, properties)


def _filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    how: str,
    broadcast: bool,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Apply a null-safe semi or anti join on the columns common to both DataFrames."""
    join_keys = [name for name in keys_df.columns if name in df.columns]
    keys_df = keys_df.withColumnsRenamed({name: f"_key_{name}" for name in join_keys})
    conditions = [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in join_keys]
    return df.join(
        F.broadcast(keys_df) if broadcast else keys_df,
        conditions if extra_condition is None else [*conditions, extra_condition],
        how,
    )


def _compute_key_ranges(keys_df: DataFrame, column: str) -> tuple[list[tuple], int]:
    """Return the (min, max) of each non-empty equal-width bucket of a column's values, and the total row count."""
    numeric_key = (
        F.unix_date(column) if dict(keys_df.dtypes)[column] == "date" else F.col(column)
    ).cast("double")
    low, high, num_keys = keys_df.agg(
        F.min(numeric_key), F.max(numeric_key), F.count("*")
    ).first()
    if low is None:
        return [], num_keys
    bucket = F.floor((numeric_key - low) * (_KEY_RANGE_COUNT / (high - low + 1)))
    ranges_df = (
        keys_df.filter(numeric_key.isNotNull())
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
    )
    return sorted(row[1:] for row in ranges_df.collect()), num_keys


def _in_key_ranges(column: str, ranges: list[tuple]) -> Column:
    """Build a range predicate that can be pushed down to Parquet row group and page statistics. Nulls always match."""

    def build_predicate(ranges: list[tuple]) -> str:
        bounds = f"{column} BETWEEN '{ranges[0][0]}' AND '{ranges[-1][1]}'"
        mid = len(ranges) // 2
        return (
            f"({bounds} AND ({build_predicate(ranges[:mid])} OR {build_predicate(ranges[mid:])}))"
            if mid
            else bounds
        )

    return F.expr(
        f"{column} IS NULL OR {build_predicate(ranges) if ranges else 'false'}"
    )
