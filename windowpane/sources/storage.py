"""Small files beside tables and logs, through Hadoop's FileSystem API.

Table schemas and job markers are a few bytes each; reading and writing
them through the session's Hadoop configuration works on every storage
Spark can use (HDFS, object stores, local disk) without running a job.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds any visible file, at any depth."""
    fs, p = _resolve(spark, folder)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def data_files(spark: SparkSession, folder: str) -> set[str]:
    """Names of the visible files directly in ``folder``; none if it does not exist."""
    fs, p = _resolve(spark, folder)
    names = {status.getPath().getName() for status in fs.listStatus(p)} if fs.exists(p) else set()
    return {name for name in names if not name.startswith(("_", "."))}


def read_text(spark: SparkSession, path: str) -> str | None:
    """The UTF-8 text of a small file, or None when it does not exist."""
    fs, p = _resolve(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, replacing it if present."""
    fs, p = _resolve(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small UTF-8 file that appears whole under its name; False if that name is taken."""
    fs, p = _resolve(spark, path)
    draft = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(jvm.org.apache.hadoop.fs.Path(draft), p, no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        fs.delete(jvm.org.apache.hadoop.fs.Path(draft), False)
        return False
    return True


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files in a folder, at any depth."""
    fs, p = _resolve(spark, folder)
    return fs.getContentSummary(p).getLength()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder with its files.  Only for folders that the caller wrote itself in this run."""
    fs, p = _resolve(spark, folder)
    fs.delete(p, True)
