"""Session helpers: where jobs may write intermediate tables.

Intermediate tables go under the shared folder the cluster names in
`spark.checkpoint.dir`, so they survive the loss of any executor. Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fightlake-checkpoint-"))
        root = sc.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/fightlake-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a parquet table under the checkpoint folder and read it back.

    Cuts lineage: later stages read the written files, and a lost executor
    costs a re-read, not a recomputation of everything before. The shuffle
    files of the write are of no more use then, and Spark removes them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Redistribute an input over as many tasks as the session asks for.

    `spark.fightlake.inputPartitions` helps with tables in a few small files,
    which would otherwise be read in as few tasks. Unset, the input stays as
    it is, which is right for large tables. Streams always do.
    """
    tasks = df.sparkSession.conf.get("spark.fightlake.inputPartitions", None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df
