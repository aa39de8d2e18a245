"""Vectors as tasks compare them: finite, equally long, and dealt out in cells of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """The rows with an id and a vector of finite numbers, as longs and doubles; other columns stay.

    Vectors may differ in length: the shorter ones are filled up with zeros.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.withColumns({"id": F.col("id").cast("long"), "vector": F.col("vector").cast("array<double>")})
    rows = rows.where(F.col("id").isNotNull() & finite)
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest == longest:
        return rows
    missing = F.lit(longest) - F.size("vector")
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), missing)))


def share_of(id_column: str, shares: Column) -> Column:
    """A number below ``shares`` that spreads ids evenly and is the same whenever it is computed."""
    return F.pmod(F.xxhash64(id_column), shares)


def up_to(shares: Column) -> Column:
    """All numbers below ``shares``, one row each."""
    return F.explode(F.sequence(F.lit(0).cast("long"), shares.cast("long") - 1))


def matrix(rows: pa.Table | pa.RecordBatch, name: str, kind: type = np.float64) -> np.ndarray:
    """An array column as a matrix with one line per row."""
    values = rows.column(name)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(rows.num_rows, -1)
