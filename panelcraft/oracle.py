"""Reference SQL for DuckDB, one file per query, kept beside the code it checks.

Some files are a shared prefix (``WITH ...``) that several queries extend;
``oracle_queries`` joins prefix and body.  The SQL runs over the input
tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_OPS = _HERE / "operators" / "sql"
_PLANS = _HERE / "plans" / "sql"

# query name -> (prefix file or None, body file)
_LAYOUT = {
    "clean_labels": (None, _OPS / "clean_labels.sql"),
    "label_coverage": (None, _OPS / "label_coverage.sql"),
    "statement_positions": (None, _OPS / "statement_positions.sql"),
    "customer_codes": (None, _OPS / "customer_codes.sql"),
    "statement_calendar": (None, _OPS / "statement_calendar.sql"),
    "late_statements": (None, _OPS / "late_statements.sql"),
    "aligned_predictions": (None, _OPS / "aligned_predictions.sql"),
    "prediction_coverage": (None, _OPS / "prediction_coverage.sql"),
    "lorenz_curve": (_OPS / "scored_rows.sql", _OPS / "lorenz_curve.sql"),
    "rank_score_fast": (_OPS / "scored_rows.sql", _OPS / "rank_score_fast.sql"),
    "log_loss": (_OPS / "scored_rows.sql", _OPS / "log_loss.sql"),
    "checkpoint_selection": (_OPS / "valid_series.sql", _OPS / "checkpoint_selection.sql"),
    "cv_score": (_OPS / "valid_series.sql", _OPS / "cv_score.sql"),
    "numeric_stats": (_PLANS / "quantized_values.sql", _PLANS / "numeric_stats.sql"),
    "first_last_values": (_PLANS / "quantized_values.sql", _PLANS / "first_last_values.sql"),
}


def _read(path: Path) -> str:
    return "\n".join(line for line in path.read_text().splitlines()
                     if not line.lstrip().startswith("--")).strip()


def oracle_queries() -> dict[str, str]:
    out = {}
    for name, (prefix, body) in _LAYOUT.items():
        text = _read(body)
        out[name] = f"{_read(prefix)}\n{text}" if prefix else text
    return out
