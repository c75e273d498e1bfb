"""Row comparison between a Spark result and a pandas frame."""

import datetime as dt
import math

import pandas as pd


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, float) and v == int(v):
        return int(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(frame: pd.DataFrame):
    return [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def spark_rows(df):
    return [tuple(_cell(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is not None, str(type(v)), v) for v in row)


def assert_same_rows(actual, expected, ordered=False):
    """``actual``: list of tuples from Spark; ``expected``: list of tuples."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if ordered:
        for i, (a, e) in enumerate(zip(actual, expected)):
            assert a == e, f"row {i}: {a} != {e}"
    else:
        a_sorted, e_sorted = sorted(actual, key=_key), sorted(expected, key=_key)
        for a, e in zip(a_sorted, e_sorted):
            assert a == e, f"{a} != {e}"
