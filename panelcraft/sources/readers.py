"""Readers for the statement feeds, labels, prediction files and training logs.

Every reader declares its schema: Parquet files are checked against it
(names and types) from their footers before any value is read, and CSV
files are parsed with it and a header row, never by type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.sources import schemas, sinks
from panelcraft.spec import PRESET, PanelSpec


def _format_of(path: str) -> str:
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def _check_parquet(spark: SparkSession, path: str, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path}: " + "; ".join(problems))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The declared columns of a CSV, found by their header names in any order.

    Values may hold line breaks, so a file is read by one task; large tables
    come as several files, each with the header.
    """
    # Nothing between two commas is null, and "" is an empty text; by default both are null.
    reader = spark.read.options(**sinks.CSV, multiLine="true", nullValue="\0")
    found = reader.csv(path).columns
    missing = [c for c in schema.names if c not in found]
    if missing:
        raise ValueError(f"{path}: missing columns {', '.join(missing)}")
    whole = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in found])
    return (reader.schema(whole).option("enforceSchema", "false").option("mode", "FAILFAST")
            .csv(path).select(schema.names))


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str | None = None) -> DataFrame:
    """Read ``path`` (Parquet or CSV with a header) with a declared schema."""
    fmt = fmt or _format_of(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    _check_parquet(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_statements(spark: SparkSession, path: str,
                    spec: PanelSpec = PRESET) -> tuple[DataFrame, PanelSpec]:
    """Read a statement feed and bind the column roles to its schema."""
    df = read_table(spark, path, schemas.statement_schema(spec))
    return df, spec.bind(df.schema)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LABEL_SCHEMA)


def read_submission_template(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SUBMISSION_SCHEMA)


def read_prediction_files(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PREDICTION_FILES_SCHEMA)


def read_prediction_csvs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Prediction files delivered as one CSV each, stacked under their names."""
    out = spark.createDataFrame([], schemas.PREDICTION_FILES_SCHEMA)
    for name, path in paths.items():
        part = read_csv(spark, path, schemas.SUBMISSION_SCHEMA)
        out = out.unionByName(part.withColumn("file_name", F.lit(name)))
    return out


def read_eval_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.EVAL_HISTORY_SCHEMA)
