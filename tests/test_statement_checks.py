"""Statement validation, its quarantine table and column roles, against plain Python."""

import math
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from brute import valid_date

from panelcraft import jobs
from panelcraft.session import work_dir
from panelcraft.sources import sinks


def test_validation_report_and_quarantine(spark, odd):
    rows = pq.read_table(f"{odd}/train_statements.parquet")
    floats = [f.name for f in rows.schema if pa.types.is_floating(f.type)]
    copies, want = defaultdict(list), {}
    for row in rows.to_pylist():
        copies[row["statement_id"]].append(row)
    for key, same in copies.items():
        row = same[0]
        cells = [row[c] for c in floats if row[c] is not None]
        report = (len(same), row["customer_ID"] is None, valid_date(row["S_2"]) is None,
                  sum(math.isnan(v) for v in cells), sum(abs(v) >= 65520 for v in cells))
        if report != (1, False, False, 0, 0):
            want[key] = (row["customer_ID"], row["S_2"], *report)
    got = jobs.validate_statements(spark, odd).select(
        "statement_id", "customer_ID", "S_2", "copies", "null_customer", "bad_date", "nan_cells", "big_cells")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert any(r[2] > 1 for r in want.values()) and any(r[3] for r in want.values())
    quarantine = sinks.read_latest(spark, work_dir(spark, "quarantine", "train_statements"))
    assert set(rows.column_names) <= set(quarantine.columns)
    assert quarantine.count() == sum(len(copies[key]) for key in want)


def test_every_column_has_a_role(spark, odd):
    roles = {r.column_name: r for r in jobs.feature_roles(spark, odd).collect()}
    assert set(roles) == set(pq.read_schema(f"{odd}/train_statements.parquet").names)
    assert roles["P_2"].role == "payment" and roles["P_2"].family and roles["P_2"].model_input
    assert roles["B_30"].role == "categorical" and not roles["B_30"].family
    assert not roles["customer_ID"].model_input
