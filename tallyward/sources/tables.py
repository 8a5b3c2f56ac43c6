"""Access to the source tables in a Parquet folder or a catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tallyward.sources.files import file_size
from tallyward.sources.schemas import SCHEMAS

# Maximum file count and total size for broadcasting a lookup table.
LOOKUP_FILES, LOOKUP_BYTES = 64, 8 * 1024**2

# Target input bytes per task. Rows expand to about 100x their Parquet size once labeled, grouped and sorted.
TASK_FILE_BYTES = 3 * 1024**2


class Sources:
    """Source tables accessed by name, as in ``src["billing_header"]``. Each table is opened on first use."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)
        self._small: dict[str, bool] = {}
        self._bytes_of = cache(lambda name: _estimated_bytes(self[name]))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read tables from ``<folder>/<name>.parquet``, each a single file or a folder of files."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read tables or views from a catalog database, conforming them to the declared schemas."""
        return cls(
            spark,
            lambda name: spark.table(f"{database}.{name}").to(
                StructType.fromDDL(SCHEMAS[name])
            ),
        )

    def with_tables(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the named tables overridden by the given DataFrames."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def is_small(self, name: str) -> bool:
        """Return whether a table's file count and size are known to be within the broadcast limits."""
        if name not in self._small:
            self._small[name] = _has_small_files(self[name])
        return self._small[name]

    def lookup(self, name: str, df: DataFrame) -> DataFrame:
        """Mark ``df`` for broadcast if the table ``name`` is small.

        ``df`` must be derived from that table and be no larger than it.
        """
        return broadcast(df) if self.is_small(name) else df

    def tasks_for(self, *names: str) -> int:
        """Return a task count that scales with the size of these tables, keeping the input per task bounded."""
        sizes = [self._bytes_of(name) for name in names]
        min_tasks = self.spark.sparkContext.defaultParallelism
        if not all(sizes):
            min_tasks = max(
                min_tasks, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
        return max(min_tasks, sum(sizes) // TASK_FILE_BYTES)


Source = str | Sources


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Open the source tables in a folder, or return an existing ``Sources`` instance unchanged."""
    return source if isinstance(source, Sources) else Sources.from_folder(spark, source)


def _has_small_files(df: DataFrame) -> bool:
    files = df.inputFiles()
    return (
        0 < len(files) <= LOOKUP_FILES
        and sum(file_size(df.sparkSession, uri) for uri in files) <= LOOKUP_BYTES
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Estimate the total input file size, sampling if there are many files. Return 0 if ``df`` is not file-based."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // LOOKUP_FILES + 1]
    return (
        sum(file_size(df.sparkSession, uri) for uri in sampled_files)
        * len(files)
        // max(len(sampled_files), 1)
    )
