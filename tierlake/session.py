"""Where a job may put intermediate and owned files.

Operators never create sessions. A job that must cut lineage or needs a
private namespace asks here for a folder. The folder lives under the shared
location the cluster names in ``spark.checkpoint.dir``, so every executor sees
it and nothing lands on one machine's local disk. Only when a session has no
such setting (a bare local session, for instance) is one derived from the
warehouse location and registered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_handed_out: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, the
    checkpoint folder already registered with the SparkContext is used; if
    there is none either, a folder under the warehouse location is
    registered, so ``DataFrame.checkpoint()`` works from then on.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = warehouse.rstrip("/") + "/_tierlake_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`shared_root` (not yet created)."""
    _handed_out.append(f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")
    return _handed_out[-1]


def remove_scratch(spark: SparkSession) -> int:
    """Delete every folder that :func:`fresh_folder` has handed out in this process; returns how many there were.

    Call it once the results that lie there have been used or stored elsewhere.
    Checkpoints are Spark's own and go with ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    removed = 0
    while _handed_out:
        path = spark._jvm.org.apache.hadoop.fs.Path(_handed_out.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan.

    A reliable checkpoint survives the loss of any executor, unlike a local
    one, and keeps iterative plans from growing without bound.
    """
    root = shared_root(df.sparkSession)
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
