"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math
from collections import Counter

import numpy as np
import pandas as pd


def canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return str(int(v)) if v == int(v) else repr(round(v, 9))
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize("UTC") if v.tz is None else v.tz_convert("UTC")
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        return canon(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(str(canon(x)) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{canon(x)}" for k, x in sorted(v.items())) + "}"
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def _dates_as_days(a: pd.DataFrame, b: pd.DataFrame):
    for c in a.columns:
        if c in b.columns and a[c].dtype == object and str(b[c].dtype).startswith("datetime64"):
            vals = a[c].dropna()
            if len(vals) and vals.map(lambda x: type(x) is datetime.date).all():
                b[c] = b[c].dt.date
    return a, b


def rows_of(df: pd.DataFrame):
    return [tuple(canon(x) for x in rec) for rec in df.itertuples(index=False)]


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, show: int = 10):
    s, d = spark_pdf.copy(), duck_pdf.copy()
    assert list(s.columns) == list(d.columns), (list(s.columns), list(d.columns))
    s, d = _dates_as_days(s, d)
    d, s = _dates_as_days(d, s)
    cs, cd = Counter(rows_of(s)), Counter(rows_of(d))
    only_s = list((cs - cd).elements())[:show]
    only_d = list((cd - cs).elements())[:show]
    assert not only_s and not only_d, f"spark only: {only_s}\nduckdb only: {only_d}"
