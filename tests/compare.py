"""Helpers to find test data and to compare results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pandas as pd

def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_match(a: list[tuple], b: list[tuple], rel_tol: float = 1e-9, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """Compare two row lists as multisets, with a tolerance on floating values."""
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=lambda r: _key([_sortable(x) for x in r]))
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=lambda r: _key([_sortable(x) for x in r]))
    if len(na) != len(nb):
        return False, f"row counts differ: {len(na)} vs {len(nb)}"
    for ra, rb in zip(na, nb):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} != {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def _sortable(x):
    if isinstance(x, float):
        return round(x, 4)
    if isinstance(x, (dt.datetime, dt.date)):
        return x.isoformat()
    if isinstance(x, tuple):
        return str(x)
    return x
