"""Small file operations on any Hadoop-compatible file system (local,
HDFS, object stores), done from the driver through the session."""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    _, fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file under a new name: written aside, then renamed
    into place.  Nothing is overwritten or deleted, so ``path`` must not
    exist yet."""
    jvm, fs, target = _fs(spark, path)
    aside = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(aside, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(aside, target):
        raise RuntimeError(f"could not publish {path}")


def unique_name(prefix: str = "") -> str:
    """A name that sorts after every name made before it: epoch millis, then
    a random suffix."""
    return f"{prefix}{time.time_ns() // 1_000_000:013d}-{uuid.uuid4().hex[:12]}"


def new_version(base: str) -> str:
    """A fresh folder path under ``base`` for one version of a dataset."""
    return os.path.join(base, unique_name("v-"))


def commit_version(spark: SparkSession, base: str, version_path: str, **extra) -> None:
    """Make ``version_path`` the current version of ``base`` by adding a
    commit record; earlier versions stay in place untouched."""
    record = {"version": os.path.basename(version_path), **extra}
    write_small_text(spark, os.path.join(base, "_commits", unique_name() + ".json"),
                     json.dumps(record))


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the latest committed version of ``base``, or None."""
    commits = [n for n in list_names(spark, os.path.join(base, "_commits"))
               if n.endswith(".json")]
    if not commits:
        return None
    record = json.loads(read_small_text(spark, os.path.join(base, "_commits", commits[-1])))
    return os.path.join(base, record["version"])


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The text of a short file, or None when it does not exist."""
    jvm, fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(target), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
