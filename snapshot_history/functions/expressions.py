"""Column builders used across the loads, the history and the reports.

Every function returns a Spark ``Column`` made of built-in expressions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*parts: ColumnOrName, sep: str = "-") -> Column:
    """Join parts with ``sep``; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) is deliberate: a station without a name must
    not get a key that looks like a real one.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


def date_key(date: ColumnOrName) -> Column:
    """Date to its ``yyyyMMdd`` text."""
    return F.date_format(_col(date), "yyyyMMdd")


def date_key_int(date: ColumnOrName) -> Column:
    """Date to its ``yyyyMMdd`` number."""
    return date_key(date).cast(T.IntegerType())


def version_key(entity_key: ColumnOrName, start: ColumnOrName) -> Column:
    """Version key: the entity key, ``-`` and the version's first date."""
    return composite_key(entity_key, date_key(start))


def partition_key(iso_date: ColumnOrName) -> Column:
    """Characters 1-4, 6-7 and 9-10 of an ISO date text, unvalidated."""
    text = _col(iso_date).cast(T.StringType())
    return F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2))


def key_to_date(key: ColumnOrName) -> Column:
    """``yyyyMMdd`` text or number back to a date; NULL when it is no date."""
    text = _col(key).cast(T.StringType())
    return F.try_to_date(text, "yyyyMMdd")


def render_text(c: ColumnOrName) -> Column:
    """Text rendering used by fingerprints and change logs.

    Dates render ``yyyy-MM-dd``; floats as the shortest text that reads back
    to the same float, with ``.0`` when whole.
    """
    return _col(c).cast(T.StringType())


def fingerprint(columns: list[str]) -> Column:
    """Lowercase hex SHA-256 of the columns' texts joined with no separator.

    NULLs are skipped, so two tuples that differ only in where a NULL sits, or
    in where one text ends and the next begins, share a fingerprint. That is
    the stored fingerprint's definition and must not change, or every station
    would open a new version.
    """
    return F.sha2(F.concat_ws("", *[render_text(c) for c in columns]), 256)


def strict_fingerprint(columns: list[str]) -> Column:
    """Collision-resistant variant: each value is length-prefixed and NULLs marked."""
    parts = [
        F.when(F.col(c).isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("V"), F.length(render_text(c)).cast("string"), F.lit(":"), render_text(c))
        )
        for c in columns
    ]
    return F.sha2(F.concat(*parts), 256)


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed number of days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def prefer_new(new: ColumnOrName, old: ColumnOrName) -> Column:
    """First non-NULL of the new and the old value."""
    return F.coalesce(_col(new), _col(old))


def business_date(run_date: _dt.date | str, lag_days: int = 1) -> _dt.date:
    """The business day a run on ``run_date`` processes: ``lag_days`` earlier."""
    return as_date(run_date) - _dt.timedelta(days=lag_days)


def as_date(value: _dt.date | str) -> _dt.date:
    """Accept a date or ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def cast_columns(df, types: dict[str, T.DataType | str], safe: bool = True):
    """Cast the named columns; ``safe`` turns bad values into NULL."""
    exprs = []
    for name in df.columns:
        if name in types:
            t = types[name]
            c = F.col(name)
            exprs.append((c.try_cast(t) if safe else c.cast(t)).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def normalized(c: ColumnOrName) -> Column:
    """Trimmed, upper-cased text for tolerant comparisons."""
    return F.upper(F.trim(_col(c)))
