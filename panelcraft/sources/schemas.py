"""Declared schemas of the inputs, so no reader infers types from data."""

from __future__ import annotations

import re

from pyspark.sql import types as T

from panelcraft import spec as S

# Value columns of the statement feed outside the four families: extra
# balance and delinquency columns, the two dropped columns and the risk
# columns.
EXTRA_NUMERIC = ("B_4", "B_16", "B_19", "B_20", "B_22",
                 "D_43", "D_44", "D_47", "D_52", "D_103", "D_131", "D_139",
                 "R_1", "R_2", "R_3", "R_4", "R_5", "R_7", "R_8")

# The feed stores value columns grouped by prefix in this order, numbers
# ascending within a prefix.
PREFIX_ORDER = ("P", "D", "B", "R", "S")


def _sort_key(name: str) -> tuple[int, int]:
    prefix, number = re.fullmatch(r"([A-Z])_(\d+)", name).groups()
    return PREFIX_ORDER.index(prefix), int(number)


def statement_value_columns(spec: S.PanelSpec = S.PRESET) -> list[str]:
    cols = set(spec.family) | set(spec.categorical) | set(EXTRA_NUMERIC)
    return sorted(cols, key=_sort_key)


def statement_schema(spec: S.PanelSpec = S.PRESET) -> T.StructType:
    fields = [T.StructField(spec.order, T.LongType(), True),
              T.StructField(spec.key, T.StringType(), True),
              T.StructField(spec.date, T.StringType(), True)]
    for c in statement_value_columns(spec):
        kind = T.IntegerType() if c in spec.categorical else T.FloatType()
        fields.append(T.StructField(c, kind, True))
    return T.StructType(fields)


LABEL_SCHEMA = T.StructType([
    T.StructField("customer_ID", T.StringType(), True),
    T.StructField("target", T.ByteType(), True),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("customer_ID", T.StringType(), True),
    T.StructField("prediction", T.DoubleType(), True),
])

PREDICTION_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("customer_ID", T.StringType(), True),
    T.StructField("prediction", T.DoubleType(), True),
])

EVAL_HISTORY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType(), True),
    T.StructField("fold", T.IntegerType(), True),
    T.StructField("iteration", T.IntegerType(), True),
    T.StructField("dataset", T.StringType(), True),
    T.StructField("metric", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
])
