"""Versioned table output.

Outputs are never overwritten in place: each write goes to a new version
folder ``<path>/v000001``, ``v000002``, ..., committed by the writer's
``_SUCCESS`` marker.  Readers take the newest committed version, so a job
stopped half-way leaves the previous table readable, and a rerun simply
commits the next version with the same content.  Nothing is ever deleted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")

# How CSV is written and read: a header, doubled quotes, and white space kept.
CSV = {"header": "true", "escape": '"', "lineSep": "\n",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@lru_cache(1)
def _path_class(jvm):
    """Looked up once: finding a class by its dotted name searches every jar."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = _path_class(jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, bytes, time of change) of the file or of all files below the folder."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    files, out = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        out.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return sorted(out)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, p, _ = _fs(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def csv_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of every ``<name>.csv`` file or folder in ``folder``, by name."""
    return {n.removesuffix(".csv"): f"{folder.rstrip('/')}/{n}"
            for n in child_names(spark, folder) if n.endswith(".csv")}


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory():
            done = fs.exists(_path_class(jvm)(st.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return sorted(out)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version under ``path``, if any."""
    done = [v for v, ok in _versions(spark, path) if ok]
    return f"{path.rstrip('/')}/v{done[-1]:06d}" if done else None


def write_versioned(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = (), **options) -> str:
    """Write ``df`` as the next version of the table at ``path``."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    nxt = (versions[-1][0] + 1) if versions else 1
    target = f"{path.rstrip('/')}/v{nxt:06d}"
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).options(**options).save(target)
    return target


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet",
                schema=None, **options) -> DataFrame:
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def write_csv(df: DataFrame, path: str) -> str:
    """Predictions as CSV with a header row and no index column."""
    return write_versioned(df, path, "csv", **CSV)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker or a sidecar); fails if it exists.

    It is written aside and then renamed, so a reader never sees half a file.
    """
    fs, p, jvm = _fs(spark, path)
    aside = _path_class(jvm)(f"{path}.{uuid4().hex}.part")
    out = fs.create(aside, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(aside, p):
        fs.delete(aside, False)
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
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
