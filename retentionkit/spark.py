"""Spark session settings and the shared work folder.

``build_session`` returns a session tuned for these jobs: adaptive query
execution (runtime coalescing, skew-join splitting and broadcast of sides
measured small at runtime), and a wall-clock session time zone.

``work_dir`` is where jobs write tables and checkpoints.  It is the folder
the cluster names in ``spark.checkpoint.dir``; only for a local session with
no such setting does it create a fresh private folder and register it.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app: str = "retentionkit", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's ``spark.checkpoint.dir`` (conf or context), or ``None``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder, registered
    as its checkpoint directory.  A cluster session without it is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    root = checkpoint_dir(spark)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)")
    root = tempfile.mkdtemp(prefix="retentionkit-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: set the context's folder from the work folder if unset."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    root = work_dir(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for one job's outputs under the work folder (a new run folder when ``fresh``)."""
    base = os.path.join(work_dir(spark), "retentionkit", job)
    if fresh:
        base = os.path.join(base, "run-" + uuid.uuid4().hex[:12])
    return base


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's FileSystem (works for HDFS and object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (rather than a folder of files)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def first_complete(spark: SparkSession, folder: str) -> str | None:
    """The first folder ``run-*`` under ``folder`` whose write has completed, if any."""
    found = _glob(spark, folder, "/run-*/_SUCCESS")
    return found[0].getPath().getParent().toString() if found else None


def _glob(spark: SparkSession, path: str, pattern: str):
    """Status of all files that match ``pattern`` below ``path``, sorted by name."""
    jvm = spark.sparkContext._jvm
    literal = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    p = jvm.org.apache.hadoop.fs.Path(literal + pattern)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of every file under ``paths``: name, size and modification time.

    A table that is rewritten or appended to gets a new fingerprint.  Each
    folder level is listed in one call, however many files it holds.
    """
    digest = hashlib.sha1()
    for path in sorted(paths):
        digest.update(path.encode())
        below = ""
        while found := _glob(spark, path, below):
            listing = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(found)
            digest.update(re.sub(r"access_time=\d*", "", listing).encode())
            below += "/*"
    return digest.hexdigest()[:12]


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file at or under ``path`` with its size and modification time, in one listing a folder level."""
    found, below = {}, ""
    while level := _glob(spark, path, below):
        listing = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(level)
        for name, folder, size, changed in re.findall(r"path=(.*?); isDirectory=(\w+);(?: length=(\d+);.*?)? modification_time=(\d+)", listing):
            if folder == "false" and os.path.basename(name)[0] not in "._":
                found[name] = f"{size}-{changed}"
        below += "/*"
    return found


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder`` but hidden ones; none if it doesn't exist."""
    return [n for n in (status.getPath().getName() for status in _glob(spark, folder, "/*") or ()) if n[0] not in "._"]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Makes a small text file appear whole, in one step; false if there is one of that name already."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), "_draft-" + uuid.uuid4().hex)
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return True
    except Py4JJavaError as error:
        if not fs.exists(target):
            raise error
        fs.delete(draft, False)
        return False


def source_key(path: str) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart."""
    whole = path if "://" in path or path.startswith("file:") else os.path.abspath(path)
    return hashlib.sha1(whole.encode()).hexdigest()[:12]
