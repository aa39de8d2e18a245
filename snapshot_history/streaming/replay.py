"""Replaying a stored table as files that arrive over time.

Structured Streaming's file source picks up files as they appear in a folder.
``replay_by_arrival`` writes a table's rows into such a landing folder in the
order of an arrival column, a few arrival days at a time, and lets the
running queries catch up after each step. It is how a history is re-streamed
(to rebuild streaming state, or to check a streaming job against a batch one).
The list of arrival days is the only thing brought to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrival_chunks(df: DataFrame, arrival: Column, days_per_batch: int) -> list[list]:
    """Distinct arrival values in order, grouped ``days_per_batch`` at a time (NULL arrives last)."""
    keys = [r[0] for r in df.select(arrival.alias("a")).distinct().collect()]
    known = sorted(k for k in keys if k is not None)
    chunks = [known[i : i + days_per_batch] for i in range(0, len(known), days_per_batch)]
    if any(k is None for k in keys):
        chunks.append([None])
    return chunks


def land_chunk(df: DataFrame, arrival: Column, chunk: list, landing: str) -> None:
    """Append the rows whose arrival value is in ``chunk`` to the landing folder."""
    values = [v for v in chunk if v is not None]
    cond = arrival.isin(values) if values else F.lit(False)
    if None in chunk:
        cond = cond | arrival.isNull()
    df.where(cond).write.mode("append").parquet(landing)


def replay_by_arrival(
    sources: list[tuple[DataFrame, Column, str]],
    catch_up: Callable[[], None],
    days_per_batch: int = 7,
    start_chunk: int = 0,
    stop_chunk: int | None = None,
) -> int:
    """Land every source's rows chunk by chunk, calling ``catch_up`` after each chunk.

    ``sources`` holds (table, arrival column, landing folder). Chunks are
    numbered over the union of all sources' arrival values; ``start_chunk``
    and ``stop_chunk`` replay only part of them (to stop and resume).
    Returns the number of chunks in the whole replay.
    """
    union_keys: set = set()
    has_null = False
    for df, arrival, _ in sources:
        for chunk in arrival_chunks(df, arrival, 1):
            for v in chunk:
                if v is None:
                    has_null = True
                else:
                    union_keys.add(v)
    ordered = sorted(union_keys)
    chunks = [ordered[i : i + days_per_batch] for i in range(0, len(ordered), days_per_batch)]
    if has_null:
        chunks.append([None])
    end = len(chunks) if stop_chunk is None else min(stop_chunk, len(chunks))
    for chunk in chunks[start_chunk:end]:
        for df, arrival, landing in sources:
            land_chunk(df, arrival, chunk, landing)
        catch_up()
    return len(chunks)
