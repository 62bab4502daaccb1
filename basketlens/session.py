"""Session-level helpers shared by jobs that write tables.

Jobs that persist tables (feature datasets, training runs, ingested feeds,
streaming checkpoints) write below the cluster's shared checkpoint folder,
the one named by ``spark.checkpoint.dir``.  The folder is read from the
session; the library never invents a machine-local location.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the shared folder for this library's outputs.

    With ``unique`` a fresh run-specific leaf is appended, so concurrent or repeated
    runs never overwrite each other's outputs.
    """
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex[:12])
    return posixpath.join(shared_dir(spark), "basketlens", *leaf)
