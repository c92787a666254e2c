"""Session settings, checkpoint and output locations.

On a cluster the checkpoint folder comes from ``spark.checkpoint.dir`` (a shared
file system such as HDFS or an object store).  Only a local-mode session with
nothing configured, as in development runs and tests, gets a private temporary
folder; a cluster session without one is an error, because a folder on one
machine does not survive the loss of that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.surveycal.outputDir"

# Settings a weighting job wants regardless of cluster size: adaptive execution
# (coalesces the many small shuffle partitions of the small aggregates, splits
# skewed join partitions) and UTC timestamps so upload times compare exactly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "surveycal") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Taken from the context or ``spark.checkpoint.dir``; created privately only
    for a local-mode session where neither is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS or object store) for cluster runs")
        configured = tempfile.mkdtemp(prefix="surveycal-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Folder for files a job writes: ``spark.surveycal.outputDir``, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/surveycal-output"


def cut_lineage(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the reliable checkpoint folder and return it read back.

    Used where a result is read several times or between iterations (raking
    sweeps, imputation rounds): a lost executor then re-reads the written
    table instead of recomputing from the raw scan.  Parquet keeps the copy
    columnar and compressed, and later reads prune columns and push filters
    down.  Each call writes to a new folder of its own.
    """
    spark = df.sparkSession
    path = join_path(checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def path_is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(p) and system.getFileStatus(p).isDirectory()


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
