"""Pairs of model inputs that carry nearly the same information."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

PAIRS = "feature_1 string, feature_2 string, correlation double"


def redundant_features(matrix: DataFrame, inputs: list[str], least: float = 0.95) -> DataFrame:
    """Pairs of ``inputs`` whose Pearson correlation is ``least`` or more in magnitude.

    Tasks add up products of columns, so what reaches the driver is one matrix
    of inputs by inputs, whatever the number of rows. Inputs are standardized
    first: their scale then cannot decide which of them count as constant.
    Constant inputs are in no pair, and fewer than two rows give none.
    """
    spark = matrix.sparkSession
    if len(matrix.select(inputs[0]).take(2)) < 2:
        return spark.createDataFrame([], PAIRS)
    rows = VectorAssembler(inputCols=inputs, outputCol="raw").transform(matrix).select("raw")
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="raw", outputCol="scaled").fit(rows)
    found = Correlation.corr(scaler.transform(rows).select("scaled"), "scaled").first()[0].toArray()
    order = np.argsort(np.array(inputs, object), kind="stable")
    found = found[np.ix_(order, order)]
    first, second = np.nonzero(np.triu(np.abs(np.nan_to_num(found)) >= least, 1))
    names = np.array(inputs, object)[order]
    return spark.createDataFrame(pd.DataFrame({
        "feature_1": names[first], "feature_2": names[second],
        "correlation": np.clip(found[first, second], -1.0, 1.0)}), PAIRS)
