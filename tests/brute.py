"""Brute-force pandas versions of the per-customer features, for tests.

They work on a whole small table in one process, in the most direct way:
sort each customer's statements and index into them.  Quantizing uses
NumPy's own float32 and float16 types.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def quantize_value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    with np.errstate(over="ignore"):
        h = np.float16(np.round(np.float32(v), 2))
    return float(h)


def valid_date(s):
    if s is None:
        return None
    t = s.strip()
    if len(t) < 10:
        return None
    head = t[:10]
    if not (head[:4].isdigit() and head[4] == "-" and head[5:7].isdigit()
            and head[7] == "-" and head[8:10].isdigit()):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None


def fin(v):
    if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))):
        return None
    return float(v)


def div(a, b):
    if a is None or b is None or b == 0:
        return None
    return fin(a / b)


def sub(a, b):
    if a is None or b is None:
        return None
    return fin(a - b)


def statements(pdf: pd.DataFrame, key="customer_ID", order="statement_id"):
    """Deduplicated statements with a key, grouped by customer, in order."""
    pdf = pdf[pdf[key].notna()].drop_duplicates(subset=[order])
    pdf = pdf.sort_values([key, order])
    return {k: g.reset_index(drop=True) for k, g in pdf.groupby(key, sort=False)}


def column_features(values: list, dated_count: int) -> dict:
    """All per-column features from the quantized values in arrival order."""
    n = len(values)
    present = [v for v in values if v is not None]
    out = {}
    latest_raw = values[-1]
    out["latest"] = fin(latest_raw)
    out["mean"] = fin(sum(present) / len(present)) if present else None
    out["min"] = fin(min(present)) if present else None
    out["max"] = fin(max(present)) if present else None
    if len(present) >= 2:
        m = sum(present) / len(present)
        with np.errstate(invalid="ignore"):
            var = sum((p - m) ** 2 for p in present) / (len(present) - 1)
        out["std"] = fin(math.sqrt(var)) if not math.isnan(var) else None
    else:
        out["std"] = None
    out["sum"] = fin(sum(present)) if present else 0.0
    out["first"] = fin(present[0]) if present else None
    out["last"] = fin(present[-1]) if present else None
    out["diff1"] = sub(latest_raw, values[-2]) if n > 1 else None
    out["diff2"] = sub(latest_raw, values[-3]) if n > 2 else None
    mid_rn = (n + 1) // 2 + 1
    out["mid"] = fin(values[mid_rn - 1]) if dated_count > 2 and mid_rn <= n else None
    latest, mean, low, high = (out[c] for c in ("latest", "mean", "min", "max"))
    out["last_lag_sub"], out["last_lag_div"] = sub(out["last"], out["first"]), div(out["last"], out["first"])
    out["min_lag_sub"], out["min_lag_div"] = sub(low, latest), div(low, latest)
    out["max_lag_sub"], out["max_lag_div"] = sub(high, latest), div(high, latest)
    out["minus_mean"], out["div_mean"] = sub(latest, mean), div(latest, mean)
    out["min_minus_max"], out["min_div_max"] = sub(low, high), div(low, high)
    return out
