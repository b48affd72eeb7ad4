"""SparkSession setup and parallelism helpers."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results do not depend on any of these settings.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Jobs and micro-batches repeat many query plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONFIG = {
    # Prefer a shuffled hash join to a sort-merge join when AQE finds that every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def get_session(
    app_name: str = "clickrank", config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with the project defaults and `config_overrides`."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_CONFIG | (config_overrides or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        spark.conf.set(key, spark_conf.get(key, value))
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> tuple:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return tuple(future.result() for future in futures)
