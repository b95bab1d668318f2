"""Session helpers: a local session for tests and scripts, and the shared
folder where jobs cut lineage and keep restartable state."""

from __future__ import annotations

import tempfile
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hopgraph") -> SparkSession:
    """A local session configured like the library expects: ANSI on, AQE on,
    UTC session time zone, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session.

    On a cluster this must be a shared file system path set in
    ``spark.checkpoint.dir``.  Only a local-mode session without the setting
    gets a fresh temporary folder, which keeps tests self-contained.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "restartable state and lineage cuts"
        )
    root = tempfile.mkdtemp(prefix="hopgraph-ckpt-")
    sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/hopgraph/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Spark's own readers and writers resolve them."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return fs.exists(jpath)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to commit a completed step)."""
    fs, jpath = _hadoop_path(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def claim_marker(spark: SparkSession, path: str, text: str) -> str:
    """Create a marker that names the winner of a race, and return its text.

    The first caller's ``text`` stays; later callers get that text back.  A marker
    whose writer stopped before it wrote the text is taken over after a few seconds.
    """
    fs, jpath = _hadoop_path(spark, path)
    for attempt in range(30):
        try:
            out = fs.create(jpath, False)
        except Py4JJavaError:
            if not fs.exists(jpath):
                raise
            found = read_marker(spark, path)
            if found:
                return found
            time.sleep(0.1)
        else:
            out.write(bytearray(text.encode("utf-8")))
            out.close()
            return text
    write_marker(spark, path, text)
    return text


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a marker file."""
    fs, jpath = _hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def input_version(spark: SparkSession, folder: str, names: list[str]) -> list[tuple[str, int, int]]:
    """Path, size and time of each file of these tables, to tell whether saved state still fits them."""
    found = []
    for name in names:
        fs, jpath = _hadoop_path(spark, f"{folder.rstrip('/')}/{name}.parquet")
        status = fs.getFileStatus(jpath)
        files = fs.listStatus(jpath) if status.isDirectory() else [status]
        found += sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files)
    return found
