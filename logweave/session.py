"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC timestamps, adaptive execution (runtime
# partition coalescing, skew splitting and broadcast conversion from measured
# sizes), Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "logweave", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session (one
    machine, as in development and tests) gets a fresh temporary folder when
    the setting is unset; on a cluster an unset directory is an error, since
    a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder, unique to this run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(load: Callable[[], DataFrame]) -> DataFrame | None:
    """The stored table that ``load`` reads, or None if nothing has been stored there yet.

    Only a missing path counts as nothing stored. Any other error stops the
    job: taking it for an empty table would restart offsets and totals.
    """
    try:
        return load()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _files(spark: SparkSession, path: str):
    """The file system that holds a path, and the path in its terms."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def list_names(spark: SparkSession, pattern: str, above: int = 0) -> list[str]:
    """The names of the files or folders that fit a pattern, or of the folder so many levels ``above`` each."""
    files, at = _files(spark, pattern)
    names = []
    for found in files.globStatus(at) or []:
        found = found.getPath()
        for _ in range(above):
            found = found.getParent()
        names.append(found.getName())
    return names


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    files, at = _files(spark, path)
    files.create(at, True).close()


def ensure_workers_import(spark: SparkSession | None = None) -> None:
    """Let Python workers import this package when it is not installed on them.

    Python UDFs are pickled by reference to their module. Where the package
    is installed on every executor this does nothing; otherwise the folder
    holding the package is added to the workers' ``PYTHONPATH``, which
    Spark passes to the Python workers of UDFs created afterwards.
    """
    import os

    import logweave

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(logweave.__file__)))
    env = spark.sparkContext.environment
    parts = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in parts:
        env["PYTHONPATH"] = os.pathsep.join([root, *parts])
