"""Checking a feed's columns against the layout its load expects.

Only the schema is read, so the check costs nothing and can stop a load
before any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from snapshot_history.sources import stations as S

# Numeric source types accepted where the layout expects a float.
_NUMERIC = (T.FloatType, T.DoubleType, T.DecimalType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def _type_ok(expected: str, actual: T.DataType | None) -> bool:
    """Whether a source column of type ``actual`` can feed a canonical ``expected`` column."""
    if actual is None:
        return False
    if expected == "float":
        return isinstance(actual, _NUMERIC)
    if expected == "date":
        return isinstance(actual, T.DateType)
    return isinstance(actual, T.StringType)


def layout_check_rows(schema: T.StructType, layout: S.FeedLayout) -> list[tuple]:
    """(source_feed, position, expected_name, actual_name, actual_type, ok) for one feed's schema."""
    fields = list(schema.fields)
    by_name = {f.name: f for f in fields}
    out: list[tuple] = []
    used: set[str] = set()
    if layout.by_position:
        for i, (name, t) in enumerate(S.CANONICAL_COLUMNS[: layout.by_position]):
            f = fields[i] if i < len(fields) else None
            if f is not None:
                used.add(f.name)
            out.append(
                (layout.feed, i + 1, name, f.name if f else None, f.dataType.simpleString() if f else None,
                 _type_ok(t, f.dataType if f else None))
            )
    else:
        for i, src in enumerate(layout.expected_names):
            t = S.CANONICAL_COLUMNS[i][1]
            f = by_name.get(src)
            if f is not None:
                used.add(f.name)
            out.append(
                (layout.feed, i + 1, src, f.name if f else None, f.dataType.simpleString() if f else None,
                 _type_ok(t, f.dataType if f else None))
            )
    for f in fields:
        if f.name not in used:
            out.append((layout.feed, None, None, f.name, f.dataType.simpleString(), True))
    return out


LAYOUT_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("source_feed", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("expected_name", T.StringType()),
        T.StructField("actual_name", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def require_layout(df: DataFrame, layout: S.FeedLayout) -> None:
    """Stop a load whose feed does not have the columns its layout expects."""
    bad = [r for r in layout_check_rows(df.schema, layout) if not r[5]]
    if bad:
        raise ValueError(f"{layout.feed} feed does not match its layout: {bad[:5]}")
