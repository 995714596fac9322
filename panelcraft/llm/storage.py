"""Stored intermediate tables and binary files in the shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelcraft.session import work_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under ``spark.checkpoint.dir``."""
    return work_dir(spark, "corpus", f"{job}-{uuid4().hex}")


def stored(df: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Write ``df`` as a table of the run and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    never the work before it.
    """
    path = f"{folder}/{name}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(folder: str):
    """(pyarrow file system, folder in it) for a path or URI; works in tasks."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def key_column(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, so extra or clashing ones never get in the way."""
    return df.select(*[df[n] for n in names])
