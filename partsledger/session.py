"""Spark session settings and shared-storage helpers.

Jobs run on whatever session the caller hands them. ``build_session`` is a
convenience for command-line runs and tests; on a cluster the session comes
from ``spark-submit`` and keeps its own settings.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC time, adaptive execution with skew-join
# splitting, and ANSI casts (bad text becomes NULL only through try_* calls).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "partsledger") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Where that is unset, a folder in the
    session's warehouse serves, which executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where several outputs read one expensive intermediate result: the
    checkpoint cuts the lineage, so a lost executor recomputes from the
    checkpoint files rather than from the source scans.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as compressed Parquet.

    Takes a fraction of a checkpoint's space, and readers skip the columns they
    do not need. How the rows were dealt to tasks is lost, so this suits tables
    that no later step joins or groups by the same keys.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(*steps: Callable[[], object]) -> None:
    """Run steps that do not need each other, such as writing several reports, at the same time.

    Small jobs then share the cluster instead of waiting for one another.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(s) for s in steps]:
            step.result()
