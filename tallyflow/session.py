"""Session construction and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints go when no DataFrame of the session needs them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def sized_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20
               ) -> dict[str, str]:
    """Settings sized for one job reading ``input_bytes`` on ``total_cores`` cores.

    Scan splits and shuffle partitions target ``partition_bytes`` each (at
    least two tasks per core), so a task's share fits in executor memory and
    spills stay rare; adaptive execution then coalesces small shuffle
    partitions and splits skewed ones.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def build_session(app_name: str = "tallyflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, applied to the context.

    Taken from the context's checkpoint directory, else from the session's
    ``spark.checkpoint.dir`` (then also set on the context, so ``checkpoint()``
    uses it). Only a local-mode session without either gets a fresh temporary
    folder, since a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tallyflow-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


class InterimTables:
    """Tables that the steps of one run hand on, in a new folder under the checkpoint root.

    Saving a table cuts the plan that made it, so a lost executor repeats only
    the current step. Saving under a name again removes the table that had the
    name, which the new one may still have been computed from.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.current = spark, scratch_dir(spark, name), {}

    def path(self, name: str) -> str:
        """A new path in the folder, for a table that is written in another way than by :meth:`save`."""
        self.drop(name)
        self.current[name] = f"{self.root}/{name}-{uuid.uuid4().hex}"
        return self.current[name]

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        self.drop(name)
        self.current[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run has saved and needs no more."""
        for name in names:
            path = self.current.pop(name, None)
            if path:
                at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)
