"""DataFrame and Column helpers shared by several operators."""

import json
import pickle
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.sources.scratch import materialise


def prepare_lookup_table(df: DataFrame, max_broadcast_rows: int = 200_000) -> DataFrame:
    """Materialise a narrow DataFrame for a join, with a broadcast hint if it has at most ``max_broadcast_rows`` rows.

    Larger tables are shuffled. Both join sides are then plain exchanges, which lets AQE split skewed partitions.
    """
    lookup_df = materialise(df)
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= max_broadcast_rows else lookup_df
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class definition. A plain broadcast pickles it by reference."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its number of elements."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_range_boundaries(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return the lower ``doc_id`` bounds of up to ``num_ranges`` ranges with similar row counts. Reads only the IDs."""
    ids = docs.select("doc_id").dropna().repartitionByRange(num_ranges, "doc_id")
    min_ids = ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("doc_id"))
    return sorted(row.doc_id for row in min_ids.collect())


def range_partition_id(boundaries: Sequence[int]) -> Column:
    """Find the index of the range containing each ``doc_id`` by binary search. Null IDs map to the first range."""
    bounds = nested_literal(boundaries, "array<bigint>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= F.col("doc_id"), idx + step
        ).otherwise(idx),
    )
