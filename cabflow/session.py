"""Session set-up and the shared work folder.

Every job that writes intermediate or published tables (typed tables, models,
stream checkpoints, serving tables) writes below one root: the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that is a shared,
fault-tolerant file system, so a lost executor never loses committed output.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import SparkSession

#: Settings every cabflow session relies on.  Times are wall-clock values
#: without a zone; the UTC session keeps conversions between zoned and
#: zone-free timestamps exact.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Empty file that marks a run folder as complete.
COMPLETE = "_COMPLETE"


def build_session(master: str | None = None, app_name: str = "cabflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings cabflow expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The stable setting is preferred over the context's own checkpoint folder
    (which carries a per-application suffix) so that stream checkpoints and
    saved models survive an application restart.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; cabflow jobs need a shared folder "
            "for checkpoints and published tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_key(folder: str) -> str:
    """Short stable key for an input folder, so outputs of different inputs never mix."""
    norm = os.path.normpath(folder)
    return os.path.basename(norm).replace("=", "_") + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Output folder of one job for one input folder."""
    return f"{work_root(spark)}/cabflow/{job}/{source_key(folder)}"


def run_dir(spark: SparkSession, job: str, folder: str) -> str:
    """A new output folder for one run of a job; earlier runs are left untouched.

    Names sort by start time, so the newest run of a job is the last in order.
    """
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{job_dir(spark, job, folder)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path object for ``path`` and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_complete(spark: SparkSession, run: str) -> None:
    """Note that everything in a run folder has been written; readers skip runs without this note."""
    path, fs = _file_system(spark, f"{run}/{COMPLETE}")
    fs.create(path, True).close()


def latest_run(spark: SparkSession, job: str, folder: str) -> str | None:
    """The newest complete run folder of a job for an input folder, or None."""
    base = job_dir(spark, job, folder)
    path, fs = _file_system(spark, base)
    if not fs.exists(path):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(path)
                    if st.getPath().getName().startswith("run-")), reverse=True)
    return next((f"{base}/{n}" for n in names if fs.exists(_file_system(spark, f"{base}/{n}/{COMPLETE}")[0])), None)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
