"""Session construction and the shared scratch folder jobs write to.

Jobs that materialize intermediate tables or cut lineage write under the
folder the cluster names in ``spark.checkpoint.dir``. When that setting is
absent and Spark runs in local mode (tests, laptops), a fresh temporary
folder is created and registered as the checkpoint directory. On a cluster
without the setting the jobs refuse to run rather than write to a
machine-local folder that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tierlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for the lakehouse jobs.

    AQE stays on so joins switch to broadcast only when the runtime size of a
    side is under ``spark.sql.autoBroadcastJoinThreshold``, skewed join
    partitions are split, and small shuffle partitions are coalesced.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sizing_for(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024,
               split_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of Parquet on ``cores`` executor cores.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    before AQE coalesces the small ones, and never fewer than 2x the cores so
    every core has work; scan splits are ``split_bytes``. For 100 TB on 8,000
    cores this gives about 400,000 shuffle partitions, which AQE then trims to
    what the joins and aggregations actually produce.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up locally when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tierlake/{purpose}-{uuid.uuid4().hex[:12]}"
