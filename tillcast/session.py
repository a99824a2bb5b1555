"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing column call sites and loading ICU case mappings each add seconds of overhead with no benefit here.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    # Avoid TCP delayed-ACK latency on small messages to and from Python workers.
    "spark.python.unix.domain.socket.enabled": "true",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a new session with the same configuration and case-sensitive column names."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if new_session.conf.get(name, None) != value:
            new_session.conf.set(name, value)
    new_session.conf.set("spark.sql.caseSensitive", "true")
    return new_session


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="tillcast-"))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, so reads of wide tables benefit from column pruning."""
    spark = df.sparkSession
    path = new_run_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
