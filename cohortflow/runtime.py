"""Spark session helpers for the shared checkpoint directory, reliable checkpoints and size-checked small DataFrames."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pickle import loads
from threading import get_ident

import pyarrow as pa
from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.sources.folders import locate

SMALL_TABLE_ROWS = 100_000
SORTED_ROWS_PER_TASK = 400_000

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Maps each thread ID to the paths tracked by its innermost active ``Scratch`` context.
_SCRATCH_PATHS: dict[int, list[str] | None] = {}


def build_session(
    name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with checkpoint cleanup enabled. Configure resources via ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return a job's output directory: ``chosen`` if set, otherwise a unique path under the checkpoint directory."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(
    df: DataFrame,
    name: str,
    options: Mapping[str, object] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Checkpoint ``df`` as Parquet. Use for large tables whose downstream reads benefit from column pruning."""
    path = resolve_output_dir(df.sparkSession, None, name)
    df.write.options(**(options or {})).parquet(
        path, partitionBy=list(partition_by) or None, compression="zstd"
    )
    if (scratch_paths := _SCRATCH_PATHS.get(get_ident())) is not None:
        scratch_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager that tracks the current thread's Parquet checkpoints so they can be deleted together."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def __enter__(self) -> "Scratch":
        self._outer, _SCRATCH_PATHS[get_ident()] = (
            _SCRATCH_PATHS.get(get_ident()),
            self._folders,
        )
        return self

    def __exit__(self, *exc_info) -> None:
        _SCRATCH_PATHS[get_ident()] = self._outer

    def release(self) -> None:
        """Delete the tracked directories, all created by ``checkpoint_to_parquet``. They must not be read afterwards."""
        while self._folders:
            fs, path = locate(self._spark, self._folders.pop())
            fs.delete(path, True)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a checkpointed DataFrame has at least one partition per core before compute-intensive work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repartition_for_sort(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a per-key sort, scaling the partition count with the estimated ``rows``."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(rows / SORTED_ROWS_PER_TASK), parallelism), *keys
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients or per-candidate scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_small(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit} rows of {df.columns}; use fewer groups."
        )
    return rows


def broadcast_if_small(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Checkpoint a narrow join input and add a broadcast hint if it has at most ``limit`` rows."""
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= limit
        else checkpointed_df
    )


class TaskLibrary:
    """Broadcasts functions to executors once, for loops where resending them costs as much as a pass over the data."""

    def __init__(self, sc: SparkContext, functions: Mapping[str, Callable]):
        self._shared = sc.broadcast({"code": cloudpickle.dumps(functions)})

    def call(self, name: str, *bound_args) -> Callable:
        """Return a callable that invokes the named function with ``bound_args`` prepended, like ``partial``."""
        broadcast_var = self._shared

        def invoke(*args):
            cache = broadcast_var.value
            if "functions" not in cache:
                cache["functions"] = loads(cache.pop("code"))
            return cache["functions"][name](*bound_args, *args)

        return invoke

    def release(self) -> None:
        self._shared.destroy()


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]], threads: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
