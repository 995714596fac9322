import datetime as dt

from pyspark.sql import functions as F

from panelcraft.functions.dates import iso_week, statement_date, weekday
from panelcraft.functions.numeric import finite, impute, quantize, safe_div

INF = float("inf")


def test_quantize_grid(spark):
    cases = [(0.125, 0.1199951171875), (0.375, 0.3798828125), (0.004, 0.0),
             (0.1, 0.0999755859375), (100.03, 100.0), (2049.0, 2048.0), (70000.0, INF),
             (-70000.0, -INF), (65504.0, 65504.0), (-0.125, -0.1199951171875),
             (float("nan"), None), (None, None), (1e-7, 0.0)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x float")
    got = [r[0] for r in df.select(quantize(F.col("x"))).collect()]
    assert got == [want for _, want in cases]


def test_quantize_matches_numpy_on_many_values(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(0, 5, 3000), rng.uniform(-70000, 70000, 1000),
                           rng.uniform(-0.05, 0.05, 1000)]).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in vals], "x float")
    got = [r[0] for r in df.select(quantize(F.col("x"))).collect()]
    with np.errstate(over="ignore"):
        want = [float(np.float16(np.round(np.float32(v), 2))) for v in vals]
    assert got == want


def test_statement_date_rules(spark):
    cases = [("2017-06-02 00:00:00", dt.date(2017, 6, 2)), ("2017/04/16", None),
             ("16-04-2017", None), ("2018-02-30", None), ("", None), (None, None),
             ("  2018-03-01 ", dt.date(2018, 3, 1)), ("2018-3-01", None),
             ("2016-02-29", dt.date(2016, 2, 29))]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(statement_date(F.col("s"))).collect()]
    assert got == [d for _, d in cases]


def test_weekday_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2021, 1, 3),),
                                (dt.date(2017, 3, 13),)], "d date")
    got = [(r[0], r[1]) for r in df.select(weekday(F.col("d")), iso_week(F.col("d"))).collect()]
    assert got == [(0, 1), (6, 53), (0, 11)]


def test_finite_division_and_imputation(spark):
    df = spark.createDataFrame([(1.0, 0.0), (INF, 1.0), (float("nan"), 2.0), (None, 1.0),
                                (3.0, 2.0)], "a double, b double")
    rows = df.select(finite(F.col("a")).alias("f"), safe_div(F.col("a"), F.col("b")).alias("d"),
                     impute(F.col("a")).alias("i")).collect()
    assert [r.f for r in rows] == [1.0, None, None, None, 3.0]
    assert [r.d for r in rows][0] is None and rows[4].d == 1.5
    assert [r.i for r in rows] == [1.0, -1.0, -1.0, -1.0, 3.0]
