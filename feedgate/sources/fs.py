"""Small Hadoop FileSystem helpers for markers, listings and renames.

Spark's readers cannot see marker files such as ``_SUCCESS`` (they are hidden), so batch
folders are listed through the Hadoop FileSystem of the session, which works for any
scheme the cluster supports (hdfs, s3a, abfs, file).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import SparkSession

FILES_AT_ONCE = 16
Item = TypeVar("Item")


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Looked up once: finding a class by its package takes far longer than a call to the file system."""
    return jvm.org.apache.hadoop.fs.Path


def _path(spark: SparkSession, path: str):
    return _path_class(_jvm(spark))(path)


@lru_cache(maxsize=1)
def _conf(context: SparkContext):
    return context._jsc.hadoopConfiguration()


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(_conf(spark.sparkContext))


def for_each(work: Callable[[Item], None], items: Iterable[Item]) -> None:
    """Do a small piece of work on the files of every item, many side by side: most of it is waiting."""
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for _ in pool.map(work, items):
            pass


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    length: int
    modified: int  # milliseconds since 1970


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Direct children of ``path``; an absent folder lists as empty."""
    if not exists(spark, path):
        return []
    out = []
    for status in _fs(spark, path).listStatus(_path(spark, path)):
        p = status.getPath()
        out.append(Entry(p.toString(), p.getName(), bool(status.isDirectory()), int(status.getLen()),
                         int(status.getModificationTime())))
    return out


def literal(path: str) -> str:
    """``path`` as part of a pattern that matches only itself."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[Entry]:
    statuses = _fs(spark, pattern).globStatus(_path(spark, pattern))
    if statuses is None:
        return []
    out = []
    for status in statuses:
        p = status.getPath()
        out.append(Entry(p.toString(), p.getName(), bool(status.isDirectory()), int(status.getLen()),
                         int(status.getModificationTime())))
    return out


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file (markers, manifests)."""
    stream = _fs(spark, path).create(_path(spark, path), overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    stream = _fs(spark, path).create(_path(spark, path), True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename one file or folder; returns whether the file system reported success."""
    return bool(_fs(spark, source).rename(_path(spark, source), _path(spark, target)))


def delete_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder this process created in the same run (staging only)."""
    return bool(_fs(spark, path).delete(_path(spark, path), True))
