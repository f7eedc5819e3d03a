"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tunelake") -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, adaptive execution."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Size shuffle partitions by the advisory byte target, not by the
        # default parallelism, so small stages do not fan out into tiny tasks.
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a fresh temporary
    folder of its own; a cluster session must name a shared one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tunelake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/tunelake/{purpose}/run-{uuid.uuid4().hex}"


def output_root(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """The lasting place of one job's output for one folder of tables, so that
    each run's snapshot there replaces the one before."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tunelake/{purpose}/{source}"


_SHIPPED: set[str] = set()
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run its functions
    over pandas or Arrow data, and hand them few rows and bytes at a time.

    Rows may hold long texts, and both the executor and the worker hold a whole
    batch of them. Limits other than Spark's defaults are left as they are.

    A cluster deployment installs tunelake on the executors or passes it with
    ``--py-files``. A local session gets a zip of the package added with
    ``addPyFile``, once per application, so it works from any folder.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")
    if spark.conf.get(_BATCH_BYTES) == "67108864b":
        spark.conf.set(_BATCH_BYTES, "4m")
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="tunelake-pyfiles-")
    archive = shutil.make_archive(f"{folder}/tunelake", "zip", package.parent, package.name)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
