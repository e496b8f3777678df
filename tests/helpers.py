"""Comparison helpers: results as sorted lists of rows with doubles rounded."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(cursor, columns):
    names = [c[0] for c in cursor.description]
    return sorted((tuple(norm(r[names.index(c)]) for c in columns) for r in cursor.fetchall()), key=_key)
