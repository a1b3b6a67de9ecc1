"""Small file-system checks through Hadoop's FileSystem, so they work on any
store Spark can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder this library created earlier in the same run; nothing may exist at ``new_path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.rename(hpath, _fs_and_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()
    )
