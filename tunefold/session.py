"""Session settings and scratch locations.

Jobs never create their own session on a cluster: the caller passes one.
``local_session`` is a convenience for tests and single-machine runs.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, broadcast conversion after a measured size, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # one rename per task output instead of two; safe here because every job writes to a
    # fresh or staging location and publishes only after the write has succeeded
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tunefold") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("TUNEFOLD_DRIVER_MEMORY", "8g"))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage all executors see, and it is an
    error if it is not.  Only a local session gets a folder of this machine.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tunefold-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate feeds several branches of a job: it is
    computed once, and a lost executor recomputes from the written copy
    instead of from the source tables.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, label: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared root and go on from the copy.

    The copy outlives lost executors, feeds several later steps without
    recomputation, and gives joins an input that Spark can split when skewed.
    Rows that differ in the columns ``by`` go to folders of their own.
    """
    return write_copy(df, fresh_dir(df.sparkSession, label), by)


def write_copy(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to the new folder ``path``, by the columns ``by``, and read it from there."""
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return read_copy(df, path)


def read_copy(df: DataFrame, path: str) -> DataFrame:
    """What an earlier run has written of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Independent writes submitted at the same time; each is still a distributed job.
CONCURRENT_JOBS = 6


def run_concurrently(tasks: dict, workers: int = CONCURRENT_JOBS) -> dict:
    """Run independent Spark actions from a few threads; returns name -> result.

    A job of many small tables otherwise runs them one after the other and
    leaves most executors idle in between.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
