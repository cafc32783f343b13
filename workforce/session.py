"""Session helpers: a local session for tools and tests, and the shared work folder.

Jobs that write tables (ingest, reports, maintenance, streams) write below the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name a
shared file system (HDFS, object store); it is read from the session and never
replaced. Only a local-mode session without the setting gets a private scratch
folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "workforce") -> SparkSession:
    """A local-mode session configured like the cluster jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` from the session. When it is unset, a local
    session gets a fresh scratch folder (and the setting is filled in); any
    other master is refused, because a machine-local folder is not visible to
    executors on other hosts.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a shared folder (HDFS or object store) "
            "so that job outputs and checkpoints survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="workforce-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/workforce-runs/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint root and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of recomputing
    the inputs) and pins down values that must not change between two uses,
    such as generated ids. One pass, unlike an eager ``checkpoint()``, which
    evaluates its input twice unless it is cached.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/workforce-materialized/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
