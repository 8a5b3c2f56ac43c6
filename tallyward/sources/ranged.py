"""A static table partitioned by key range, for streams that look up a few of its rows at a time."""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyward.session import checkpoint, new_job_folder

ROWS_PER_RANGE, MAX_RANGES = 2_000_000, 10_000


class RangePartitionedTable:
    """A copy of ``rows`` in the shared folder, partitioned into ``key`` ranges with roughly equal row counts."""

    def __init__(self, rows: DataFrame, key: str):
        rows, path = checkpoint(rows), new_job_folder(rows.sparkSession, "ranges")
        num_ranges = min(rows.count() // ROWS_PER_RANGE + 1, MAX_RANGES)
        lower_bounds = rows.approxQuantile(
            key, [i / num_ranges for i in range(num_ranges)], 0.1 / num_ranges
        ) or [0]
        self._ranges = Bucketizer(
            splits=[-inf, *sorted(set(lower_bounds)), inf],
            inputCol=key,
            outputCol="key_range",
        )
        bucketized = self._placed(rows)
        bucketized.hint("rebalance", "key_range").write.partitionBy(
            "key_range"
        ).parquet(path)
        self._rows = rows.sparkSession.read.schema(bucketized.schema).parquet(path)

    def near(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the ranges that ``keys`` fall in, pruning the other partitions."""
        range_ids = (
            self._placed(keys.dropna(subset=self._ranges.getInputCol()))
            .select("key_range")
            .distinct()
            .collect()
        )
        return self._rows.filter(
            col("key_range").isin([range_id for (range_id,) in range_ids])
        ).drop("key_range")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return self._ranges.transform(rows).withColumn(
            "key_range", col("key_range").cast("int")
        )
