"""Writing job results as Parquet tables, without ever deleting earlier output.

Results go to folders the job creates.  Outputs that a retry may write a
second time (a stream's per-batch output, a batch snapshot) use
commit-once folders: each attempt writes to its own ``attempt=<id>``
subfolder and then records itself in a ``_COMMITTED`` marker.  A retry that
finds the marker reuses the committed attempt instead of writing again, and
readers only ever read committed attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading back means later steps depend on the stored files, not on the
    lineage that produced them, so a lost executor cannot force a rerun of
    the upstream job.  An existing ``path`` is an error, never overwritten.
    ``compression`` names the codec, if not the session's.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None if there is none."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file unless it exists.

    The file appears whole or not at all: it is written beside its place, then
    renamed in one step that never replaces a file, so of two racing writers the first wins.
    """
    jpath, fs = _fs(spark, path)
    folder, name = path.rsplit("/", 1)
    draft, _ = _fs(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    keep = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(jpath), keep)
    except Py4JJavaError:
        if not fs.exists(jpath):  # not a file that was there first
            raise


def committed_attempt(spark: SparkSession, root: str) -> str | None:
    """The committed attempt folder under ``root``, if any."""
    name = read_text(spark, f"{root}/{MARKER}")
    if name is None:
        return None
    if not name:
        raise RuntimeError(f"empty commit marker {root}/{MARKER}: delete it to write the batch again")
    return f"{root}/{name}"


def commit_once(spark: SparkSession, root: str, write: Callable[[str], object]) -> str:
    """Run ``write(folder)`` for a new attempt under ``root`` unless one is committed.

    Returns the committed attempt folder.  If two attempts race, the first
    marker wins and the other attempt's files are simply never read.
    """
    done = committed_attempt(spark, root)
    if done is not None:
        return done
    name = f"attempt={uuid.uuid4().hex}"
    write(f"{root}/{name}")
    write_text_once(spark, f"{root}/{MARKER}", name)
    done = committed_attempt(spark, root)
    if done is None:
        raise RuntimeError(f"could not commit {root}/{name}")
    return done


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Committed attempt folders of every ``batch=<id>`` under ``root``."""
    if not path_exists(spark, root):
        return []
    jpath, fs = _fs(spark, root)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            done = committed_attempt(spark, f"{root}/{name}")
            if done is not None:
                out.append(done)
    return out
