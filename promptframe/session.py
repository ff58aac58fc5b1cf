"""Session-level helpers: where jobs keep their tables and checkpoints.

Jobs that write stage tables need a shared, durable folder.  It is taken from
the session, in this order:

1. ``spark.promptframe.workspace`` if the user set it;
2. otherwise a ``promptframe`` folder under ``spark.sql.warehouse.dir``.

On a cluster the warehouse lives on shared storage (HDFS, object store), so both
survive the loss of an executor.  Lineage is cut with ``DataFrame.checkpoint``
into the folder the cluster names in ``spark.checkpoint.dir``; only when the
session has none is a folder under the workspace used.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.promptframe.workspace"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables a job writes."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "promptframe")
    return _strip_scheme(root)


def table_location(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Folder of the workspace table called ``name``.

    ``scope`` (for instance the job and the source folder it reads) gives the
    table its own namespace: tables that jobs read back on a later run, such as
    merge targets and request logs, stay apart for different inputs, and two
    jobs writing a stage table of the same name never overwrite each other's
    results.
    """
    if scope:
        import hashlib

        name = f"{name}-{hashlib.md5(scope.encode('utf-8')).hexdigest()[:10]}"
    return posixpath.join(workspace(spark), name)


def stage_folder(spark: SparkSession, job: str, source: str | None, output: str | None = None) -> str | None:
    """Folder of the stage tables that ``job`` writes for the tables in ``source``.

    That is ``output`` if given, else a workspace folder for this job and source.  A
    job that reads the session catalog (no ``source``) writes there too: None.
    """
    if output is not None or source is None:
        return output
    return table_location(spark, job, scope=source)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if it has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(workspace(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` once and cut its lineage with a reliable checkpoint.

    Used after model calls so that later actions on the result never repeat
    them.  The checkpoint goes to the shared checkpoint folder, so a lost
    executor does not lose the data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the workspace for one run of a job."""
    return posixpath.join(workspace(spark), "_runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that will read it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
