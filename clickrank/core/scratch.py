"""Materialize intermediate results to shared storage so that they survive executor loss.

Each scratch directory gets a unique random name. Only scratch directories created by the running
application are ever deleted: on exit, or earlier at the end of a `scope`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickrank.core import storage

_scoped_dirs: ContextVar[list | None] = ContextVar("made_in_scope", default=None)
_root_dir_lock = Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    with _root_dir_lock:
        return f"file://{_local_temp_root().name}"


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clickrank-", ignore_cleanup_errors=True)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory and return its path."""
    path = f"{get_scratch_root(spark)}/clickrank-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = storage.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    scratch_dirs = _scoped_dirs.get()
    if scratch_dirs is not None:
        scratch_dirs.append((fs, hadoop_path))
    return path


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so that long runs do not accumulate them."""
    scratch_dirs = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        _delete_dirs(scratch_dirs)


def iterate_with_cleanup() -> Iterator[int]:
    """Yield iteration numbers, deleting each iteration's scratch directories once the next one has finished.

    Must be used inside a `scope`.
    """
    scratch_dirs = _scoped_dirs.get()
    loop_start = len(scratch_dirs)
    for iteration in count():
        iteration_start = len(scratch_dirs)
        yield iteration
        _delete_dirs(scratch_dirs[loop_start:iteration_start])
        del scratch_dirs[loop_start:iteration_start]


def _delete_dirs(scratch_dirs: list) -> None:
    for fs, hadoop_path in scratch_dirs:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as a write finishes, instead of at a later garbage collection.

    An explicit session setting, whether true or false, is left unchanged.
    """
    is_configured = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None
    if not is_configured:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the session `spark` if one is given.

    This truncates the lineage, pins partition-dependent values, and gives the optimizer accurate size
    statistics. Downstream reads scan only the columns they need.
    """
    spark = spark or rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "table")
    rows.write.parquet(scratch_dir, "append", compression=compression)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediate scratch tables it created."""
    scratch_dir = create_scratch_dir(spark, "table")
    with scope():
        df = build_fn()
        df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_with_metrics(
    rows: DataFrame, compression: str | None = None, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    return materialize(observed_df, compression=compression), observation.get
