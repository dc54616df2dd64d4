"""Spark session setup and tuning, shared directory access, and execution helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The sources are highly compressed: one megabyte takes seconds to process, so small partitions justify a task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Source tables repeat their labels on every row, so they expand about 20x when read.
STORED_BYTES_PER_PARTITION = 16 << 20
MAX_SHUFFLE_PARTITIONS = 200_000
# Each limit corresponds to at most 500,000 source records, which a task can group or sort in memory.
STORED_BYTES_PER_TASK = 4 << 20
SHUFFLED_BYTES_PER_TASK = 8 << 20

_shared_dir_lock = threading.Lock()
_sizing_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("areapulse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Set the shuffle partition count from a table's size on disk, unless it is already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        target_partitions = min(
            stored_bytes // STORED_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            max(target_partitions, spark.sparkContext.defaultParallelism),
        )


def tune_task_parallelism(spark: SparkSession, stored_bytes: int) -> None:
    """Scale parallelism with a table's size on disk to keep the number of rows per task bounded.

    Spark sizes partitions by compressed bytes, which would give each task many millions of these rows. Partition
    counts are only ever increased. AQE coalesces small partitions, using the session's advisory size if already set.
    """
    target_partitions = min(
        stored_bytes // STORED_BYTES_PER_TASK, MAX_SHUFFLE_PARTITIONS
    )
    cores = spark.sparkContext.defaultParallelism
    if target_partitions <= cores:
        return
    with _sizing_lock:
        defaults = {
            _MIN_SCAN_PARTITIONS_KEY: cores,
            _INITIAL_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
        }
        for setting, default in defaults.items():
            if target_partitions > int(spark.conf.get(setting, None) or default):
                spark.conf.set(setting, target_partitions)
        if spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY, None) is None:
            spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, SHUFFLED_BYTES_PER_TASK)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(SHARED_DIR_KEY, None) or context.getCheckpointDir()
        if shared_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    f"set {SHARED_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="areapulse-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/areapulse-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it can be reused and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, which gives Spark accurate size statistics, unlike ``materialize``.

    This lets Spark choose a join strategy before shuffling the other side. Iterative jobs need it too: a checkpoint
    retains its plan's size estimate, which each subsequent join multiplies.
    """
    staging_dir = new_scratch_path(frame.sparkSession)
    frame.write.parquet(staging_dir, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_dir)


def get_full_parallelism(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy work on small data, which AQE would otherwise coalesce."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame (e.g. fitted parameters) via Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails. The first exception in submission order is then raised.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
