"""Spark session setup for the CLI, and helpers for the jobs' shared working folder."""

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These reduce the time spent building, explaining and recompiling large query plans such as the mart's.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName("tallyward")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tallyward-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the folder where a job overwrites its tables, by default under this application's shared folder."""
    return output or f"{get_shared_folder(spark)}/tables"


def new_job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder, for a job that must start without existing state."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss.

    The upstream shuffle files are never needed again, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        # A DataFrame captures this setting when it is created.
        df = df.select("*")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
    return df.checkpoint()


def create_run_report(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small run report DataFrame from literal rows."""
    structs = (struct(*map(lit, row)).cast(StructType.fromDDL(schema)) for row in rows)
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))
