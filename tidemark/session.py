"""Spark session setup, shared temporary storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.files import create_temp_folder, remove_folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

_temp_table_registry: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "temporary tables"
)


def build_session(
    app_name: str = "tidemark", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive execution, UTC and no Spark UI. ``overrides`` take precedence."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (overrides or {}))
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target partition count: the larger of the shuffle partitions and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tidemark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Paths are grouped by application so they can expire together."""
    return f"{get_shared_dir(spark)}/tidemark-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing ``temporary_tables``, or else the application, exits."""
    folder = new_scratch_path(spark, prefix)
    create_temp_folder(spark, folder)
    _temp_table_registry.get([]).append((spark, folder))
    return f"{folder}/files"


def materialize(
    rows: DataFrame, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Compute ``rows`` once and store the result as Parquet in the shared directory, so it survives executor loss.

    Reading it back enables column pruning and predicate pushdown, and gives the optimizer its actual size.
    ``options`` are passed to the Parquet writer.
    """
    path = new_temp_path(rows.sparkSession, "table")
    # Continuous values rarely repeat, so dictionary encoding would only slow down the write.
    rows.write.option("parquet.enable.dictionary", False).options(
        **options or {}
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables written by ``materialize`` inside a block or decorated function when it exits.

    Use it for work that publishes all of its results. It prevents a stream from filling up the shared directory.
    """
    temp_folders: list[tuple[SparkSession, str]] = []
    token = _temp_table_registry.set(temp_folders)
    try:
        yield
    finally:
        _temp_table_registry.reset(token)
        for spark, folder in temp_folders:
            remove_folder(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but for data that is always read in full and must keep its partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame (e.g. parameters or weights) that needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1) if records else df


def run_concurrently[T](
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
