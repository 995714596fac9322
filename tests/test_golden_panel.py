"""A hand-worked panel of four customers, plus a replayed row and a keyless row."""

import pytest
from pyspark.sql import types as T

from panelcraft.operators.positions import SkewPolicy
from panelcraft.plans import customer_features as CF
from panelcraft.spec import PanelSpec

SCHEMA = T.StructType([
    T.StructField("statement_id", T.LongType()), T.StructField("customer_ID", T.StringType()),
    T.StructField("S_2", T.StringType()), T.StructField("P_2", T.FloatType()),
    T.StructField("B_9", T.FloatType()), T.StructField("B_30", T.IntegerType())])

ROWS = [
    (1, "A", "2017-12-31", None, 1.0, None), (2, "A", "2018-01-31", 0.5, 2.0, 1),
    (3, "A", "2018-02-25", 1.0, 4.0, 1), (4, "A", "2018-03-30", 1.5, 0.0, 2),
    (5, "B", "2018-03-15", 0.25, 0.5, 0), (6, "C", "2018-01-10", 2.0, None, 0),
    (7, "C", "2018-02-10", 1.0, None, -1), (8, "C", "2018-03-10", None, None, 0),
    (9, "D", "2018-02-04", 0.5, 1.0, None), (10, "D", "2018-03-05", 0.5, 0.25, None),
    (3, "A", "2018-02-25", 1.0, 4.0, 1),       # a replayed copy of statement 3
    (11, None, "2018-03-05", 9.0, 9.0, 9),     # no customer: left out
]

SPEC = PanelSpec(payment=("P_2",), balance=("B_9",), spend=(), delinquency=(),
                 categorical=("B_30",), averaged_categorical=("B_30",), dropped=(),
                 after_pay_items=(), after_pay_payments=()).bind(SCHEMA)

# Both ways of positioning statements must give the same answers: every key
# normal, or every key hot and split into tiny buckets.
POLICIES = [SkewPolicy(), SkewPolicy(hot_min_rows=1, rows_per_bucket=1)]


@pytest.fixture(scope="module")
def stmts(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_key(df, feature=None, cols=()):
    rows = df.collect()
    if feature is not None:
        rows = [r for r in rows if r["feature"] == feature]
    return {r["customer_ID"]: tuple(r[c] for c in cols) for r in rows}


def approx(d, nd=6):
    return {k: tuple(None if v is None else round(v, nd) for v in t) for k, t in d.items()}


@pytest.mark.parametrize("policy", POLICIES)
def test_numeric_stats(stmts, policy):
    got = approx(by_key(CF.numeric_stats(stmts, SPEC, policy), "P_2",
                        ("mean", "min", "max", "std")))
    assert got == {"A": (1.0, 0.5, 1.5, 0.5), "B": (0.25, 0.25, 0.25, None),
                   "C": (1.5, 1.0, 2.0, 0.707107), "D": (0.5, 0.5, 0.5, 0.0)}


@pytest.mark.parametrize("policy", POLICIES)
def test_positional_features(stmts, policy):
    assert by_key(CF.latest_statements(stmts, SPEC, policy), "P_2", ("value",)) == \
        {"A": (1.5,), "B": (0.25,), "C": (None,), "D": (0.5,)}
    assert by_key(CF.first_last_values(stmts, SPEC, policy), "P_2", ("first", "last")) == \
        {"A": (0.5, 1.5), "B": (0.25, 0.25), "C": (2.0, 1.0), "D": (0.5, 0.5)}
    assert by_key(CF.lag_differences(stmts, SPEC, policy), "P_2", ("diff1", "diff2")) == \
        {"A": (0.5, 1.0), "B": (None, None), "C": (None, None), "D": (0.0, None)}
    assert by_key(CF.middle_statements(stmts, SPEC, policy), "P_2", ("mid",)) == \
        {"A": (1.0,), "B": (None,), "C": (None,), "D": (None,)}
    assert by_key(CF.family_sums(stmts, SPEC, policy), "B_9", ("sum",)) == \
        {"A": (7.0,), "B": (0.5,), "C": (0.0,), "D": (1.25,)}


@pytest.mark.parametrize("policy", POLICIES)
def test_categorical_and_calendar(stmts, policy):
    cat = approx(by_key(CF.categorical_stats(stmts, SPEC, policy), None,
                        ("B_30_count", "B_30_nunique", "B_30_std", "B_30_first")))
    assert cat == {"A": (3, 2, 0.57735, 1), "B": (1, 1, None, 0), "C": (3, 2, 0.57735, 0),
                   "D": (0, 0, None, None)}
    means = approx(by_key(CF.categorical_means(stmts, SPEC, policy), None, ("B_30_mean",)))
    assert means == {"A": (1.333333,), "B": (0.0,), "C": (-0.333333,), "D": (None,)}
    assert by_key(CF.sunday_counts(stmts, SPEC, policy), None, ("S_2_Sun_Count",)) == \
        {"A": (2,), "B": (None,), "C": (None,), "D": (1,)}
    assert approx(by_key(CF.week_spread(stmts, SPEC, policy), None, ("S_2_wk_std",))) == \
        {"A": (21.916508,), "B": (None,), "C": (4.0,), "D": (3.535534,)}
    assert by_key(CF.statement_counts(stmts, SPEC, policy), None,
                  ("statements", "S_2_Count")) == \
        {"A": (4, 4), "B": (1, 1), "C": (3, 3), "D": (2, 2)}
    assert by_key(CF.payment_balance_ratio(stmts, SPEC, policy), None, ("P2B9",)) == \
        {"A": (None,), "B": (0.5,), "C": (None,), "D": (2.0,)}
