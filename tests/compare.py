"""Compare a Spark result with a pandas frame (usually from reference SQL)."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            non_null = s.dropna()
            if len(non_null) and all(hasattr(v, "year") and not isinstance(v, str) for v in non_null[:50]):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(out[c]) or pd.api.types.is_integer_dtype(out[c]):
            out[c] = out[c].astype("float64")
        if str(out[c].dtype) in ("boolean", "Int64", "Int32", "Float64"):
            out[c] = out[c].astype("float64")
        if out[c].dtype == object:
            vals = out[c].dropna()
            if len(vals) and all(isinstance(v, (bool, np.bool_)) for v in vals[:50]):
                out[c] = out[c].map(lambda v: None if v is None or v is pd.NA else float(v)).astype("float64")
    return out


def assert_frames_match(left: pd.DataFrame, right: pd.DataFrame, keys: list[str],
                        rtol: float = 1e-6, atol: float = 1e-8) -> None:
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a = _normalize(left).sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    b = _normalize(right).sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf = pd.to_numeric(x, errors="coerce").to_numpy(dtype="float64")
            yf = pd.to_numeric(y, errors="coerce").to_numpy(dtype="float64")
            ok = np.isclose(xf, yf, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: " \
                             f"{xf[~ok][:5]} vs {yf[~ok][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c} differs at rows {bad[:5]}: " \
                            f"{[xs[i] for i in bad[:5]]} vs {[ys[i] for i in bad[:5]]}"


def check_against_sql(spark_df, con, sql: str, keys: list[str], **tol) -> int:
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    right = right[[c for c in left.columns if c in right.columns]] if set(left.columns) <= set(right.columns) else right
    assert_frames_match(left, right, keys, **tol)
    return len(left)


# Order-free comparison on all columns, for results without a natural key.

def _plain(v):
    """Nested arrays (lists, tuples, NumPy arrays) as nested lists of plain values."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in v]
    if isinstance(v, (np.floating, float)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    return v


def _scalar_text(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr(_plain(v))
    return str(v)


def _norm_all(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), np.nan).astype("float64")
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s) or str(s.dtype) in (
                "boolean", "Int64", "Int32", "Int16", "Int8", "Float64", "Float32"):
            s = pd.to_numeric(s.astype(object).where(s.notna(), None), errors="coerce").astype("float64")
        else:
            vals = s.dropna()
            if len(vals) and all(hasattr(v, "year") and not isinstance(v, str) for v in vals[:50]):
                t = pd.to_datetime(s)
                if isinstance(t.dtype, pd.DatetimeTZDtype):
                    t = t.dt.tz_convert("UTC").dt.tz_localize(None)
                s = t.astype("datetime64[us]").astype("int64").where(t.notna(), np.nan).astype("float64")
            elif len(vals) and all(isinstance(v, (bool, np.bool_)) for v in vals[:50]):
                s = s.map(lambda v: np.nan if v is None or v is pd.NA else float(v)).astype("float64")
            else:
                s = s.map(_scalar_text)
        out[c] = s
    return out


def frames_match(left: pd.DataFrame, right: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6) -> str | None:
    """None when the frames hold the same rows in any order, else a message."""
    if list(left.columns) != list(right.columns):
        return f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a, b = _norm_all(left), _norm_all(right)
    num = [c for c in a.columns if a[c].dtype == "float64" and b[c].dtype == "float64"]
    txt = [c for c in a.columns if c not in num]
    keys = txt + num

    def srt(d):
        k = d.copy()
        for c in num:
            k[c] = k[c].round(4)
        for c in txt:
            k[c] = k[c].map(lambda v: "\x00" if v is None else v)
            d = d.assign(**{c: d[c].astype(object).map(lambda v: None if v is None else str(v))})
        order = k.sort_values(keys, kind="mergesort", na_position="first").index
        return d.loc[order].reset_index(drop=True)

    a, b = srt(a), srt(b)
    for c in a.columns:
        if c in num:
            ok = np.isclose(a[c].to_numpy(), b[c].to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
            if not ok.all():
                i = np.where(~ok)[0][:5]
                return f"column {c} differs at {i}: {a[c].to_numpy()[i]} vs {b[c].to_numpy()[i]}"
        else:
            x, y = a[c].tolist(), b[c].tolist()
            bad = [i for i, (p, q) in enumerate(zip(x, y)) if p != q]
            if bad:
                return f"column {c} differs at {bad[:5]}: {[x[i] for i in bad[:3]]} vs {[y[i] for i in bad[:3]]}"
    return None


def assert_same_rows(spark_df, con, sql: str, **tol) -> int:
    left = spark_df.toPandas()
    err = frames_match(left, con.execute(sql).df(), **tol)
    assert err is None, err
    return len(left)
