"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], dt.date) \
                and not isinstance(s.dropna().iloc[0], dt.datetime):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or str(s.dtype) == "boolean":
            out[c] = s.astype(object).where(s.notna(), None)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith("Int"):
            out[c] = s.astype("float64")
    return out


def _sort_key(pdf: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=pdf.index)
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_float_dtype(s):
            keys[c] = s.round(6).astype(str)
        else:
            keys[c] = s.astype(str)
    return keys


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9,
                     float_slack: dict | None = None) -> None:
    """Multiset equality of two frames; doubles compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalize(actual), _normalize(expected)
    a = a.iloc[_sort_key(a).sort_values(list(a.columns)).index.map(a.index.get_loc)].reset_index(drop=True)
    e = e.iloc[_sort_key(e).sort_values(list(e.columns)).index.map(e.index.get_loc)].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            x = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            slack = (float_slack or {}).get(c, 0.0)
            ok = np.isclose(x, y, rtol=rtol, atol=max(atol, slack), equal_nan=True)
            bad = np.flatnonzero(~ok)
            assert not len(bad), f"column {c}: {len(bad)} mismatches, first rows {a.iloc[bad[:3]].to_dict('records')} " \
                                 f"vs {e.iloc[bad[:3]].to_dict('records')}"
        else:
            xs = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in x]
            ys = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {[(xs[i], ys[i]) for i in bad[:3]]}"
