"""Where jobs keep what they write: models, ledgers, quarantines, stream state.

Every written artefact lives under one shared folder so that executors on any
machine can read it back. The folder is taken from the session: the setting
``flowlab.work.dir`` if present, else ``spark.checkpoint.dir`` (the folder the
cluster already names for reliable checkpoints). Nothing machine-local is used.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared base folder for written artefacts."""
    configured = spark.conf.get("flowlab.work.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or flowlab.work.dir) "
            "to a location every executor can reach."
        )
    return checkpoint.rstrip("/") + "/flowlab"


def run_folder(spark: SparkSession) -> str:
    """Folder for tables that this application writes between two steps of a job.

    Results may still read them, so nothing here is deleted on its own. Once the
    application has ended and its results are saved, the whole folder can go.
    """
    return f"{shared_root(spark)}/runs/{spark.sparkContext.applicationId}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a compressed table of this application and go on from that copy.

    Later steps read only the columns they need, and nothing is computed twice.
    """
    place = f"{run_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(place)
    return df.sparkSession.read.parquet(place)


def dataset_root(spark: SparkSession, table_dir: str) -> str:
    """Folder for artefacts derived from the tables in ``table_dir``.

    Different input folders get different workspaces, so models fitted on one
    data set are never applied to another by accident.
    """
    name = os.path.basename(os.path.normpath(table_dir)) or "tables"
    digest = hashlib.sha1(os.path.abspath(table_dir).encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/{name}-{digest}"


def on_file_system(spark: SparkSession, path: str):
    """(file system, path) of ``path`` wherever it is (local, HDFS, object store)."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, place = on_file_system(spark, path)
    return bool(fs.exists(place))


def publish(spark: SparkSession, folder: str, write: Callable[[str], None], kind: str = "") -> str:
    """Let ``write`` fill a new version of what ``folder`` holds, then make it visible to readers.

    A version is a folder of its own and counts only once its mark is there,
    which is set last. So readers keep the version before until the new one is
    complete, and a write that fails midway changes nothing for them. Old
    versions stay until their owner removes them. Of two versions written at the
    same time both are kept. ``kind`` ends the version's name.
    """
    found = versions(spark, folder)
    number = 1 + (int(found[-1].split("=")[1].split("-")[0]) if found else 0)
    name = f"version={number:09d}-{uuid.uuid4().hex[:8]}{kind}"
    write(f"{folder}/{name}")
    fs, mark = on_file_system(spark, f"{folder}/_complete-{name}")
    fs.create(mark).close()
    return f"{folder}/{name}"


def withdraw(spark: SparkSession, version: str) -> None:
    """Delete a version that this process published; readers go on with the newest one left."""
    folder, name = version.rsplit("/", 1)
    for path in (f"{folder}/_complete-{name}", version):
        fs, place = on_file_system(spark, path)
        fs.delete(place, True)


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete versions in ``folder``, oldest first."""
    fs, marks = on_file_system(spark, f"{folder}/_complete-*")
    return sorted(x.getPath().getName().removeprefix("_complete-") for x in fs.globStatus(marks) or ())


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")
