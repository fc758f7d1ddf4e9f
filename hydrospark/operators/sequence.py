"""Ordered scans over series that stay parallel when one series is huge.

A plain ``Window.partitionBy(site).orderBy(time)`` sends a whole series to one
task; a gauge that reports irregularly can hold a large share of the feed.
These helpers window over (series keys, time chunk) instead and repair the
chunk edges with a small per-chunk summary: the summary has one row per chunk,
so its own per-series window is bounded by the number of chunks (days by
default), not by the number of readings. It grows with the table all the same
and compresses so well that Spark would take it for small, so it is merged in,
never broadcast.

* :func:`with_previous` / :func:`with_next` - the adjacent row in time order.
* :func:`with_running_sum` - prefix sums in time order.
* :func:`with_last_known` - nearest earlier/later row whose value is not NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
_CHUNK = "_chunk"


def chunk_id(ts: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def _with_chunk(df: DataFrame, ts: str, chunk_seconds: int) -> DataFrame:
    return df.withColumn(_CHUNK, chunk_id(ts, chunk_seconds))


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                  chunk_seconds: int = DAY_SECONDS, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<col>`` from the previous row of the same series."""
    return _adjacent(df, keys, ts, cols, chunk_seconds, prefix, forward=True)


def with_next(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
              chunk_seconds: int = DAY_SECONDS, prefix: str = "next_") -> DataFrame:
    """Add ``next_<ts>`` and ``next_<col>`` from the next row of the same series."""
    return _adjacent(df, keys, ts, cols, chunk_seconds, prefix, forward=False)


def _adjacent(df, keys, ts, cols, chunk_seconds, prefix, forward):
    keys = list(keys)
    fields = [ts, *cols]
    d = _with_chunk(df, ts, chunk_seconds)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(ts))
    row = F.struct(*[F.col(c) for c in fields])
    local = F.lag(row).over(w) if forward else F.lead(row).over(w)
    d = d.withColumn("_local", local)
    edge = (F.max_by(row, F.col(ts)) if forward else F.min_by(row, F.col(ts))).alias("_edge")
    summary = d.groupBy(*keys, _CHUNK).agg(edge)
    ws = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry = F.lag("_edge").over(ws) if forward else F.lead("_edge").over(ws)
    summary = summary.select(*keys, _CHUNK, carry.alias("_carry"))
    d = d.join(summary.hint("merge"), [*keys, _CHUNK], "left")
    adj = F.coalesce(F.col("_local"), F.col("_carry"))
    d = d.select(*df.columns, *[adj[c].alias(prefix + c) for c in fields])
    return d


def with_running_sum(df: DataFrame, keys: Sequence[str], ts: str, exprs: dict[str, Column],
                     chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add, per name, the running sum of its expression in time order (current row included).

    Rows that share a time are summed in an arbitrary but fixed order; callers
    give series with distinct times.
    """
    keys = list(keys)
    d = _with_chunk(df, ts, chunk_seconds)
    for name, e in exprs.items():
        d = d.withColumn("_x_" + name, e.cast("long"))
    w = (Window.partitionBy(*keys, _CHUNK).orderBy(F.col(ts))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in exprs:
        d = d.withColumn("_l_" + name, F.sum("_x_" + name).over(w))
    summary = d.groupBy(*keys, _CHUNK).agg(*[F.sum("_x_" + n).alias("_t_" + n) for n in exprs])
    ws = (Window.partitionBy(*keys).orderBy(_CHUNK)
          .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, _CHUNK, *[
        F.coalesce(F.sum("_t_" + n).over(ws), F.lit(0)).alias("_o_" + n) for n in exprs])
    d = d.join(summary.hint("merge"), [*keys, _CHUNK], "left")
    return d.select(*df.columns, *[(F.col("_l_" + n) + F.col("_o_" + n)).alias(n) for n in exprs])


def with_last_known(df: DataFrame, keys: Sequence[str], ts: str, value: str,
                    chunk_seconds: int = DAY_SECONDS, forward: bool = True,
                    prefix: str | None = None, chunk: Column | None = None,
                    tiebreak: str | None = None) -> DataFrame:
    """Nearest row at or before (``forward``) or at or after the current one whose
    ``value`` is not NULL: adds ``<prefix>ts`` and ``<prefix>value``.

    ``ts`` may be any orderable column; ``chunk`` then gives a monotone chunk
    id (for example a value bin) in place of the time chunk. Rows that tie on
    ``ts`` are ordered by ``tiebreak`` ascending in both directions.
    Looking ahead uses a descending window so each frame starts at the
    partition edge and is computed incrementally.
    """
    keys = list(keys)
    prefix = prefix or ("known_before_" if forward else "known_after_")
    d = df.withColumn(_CHUNK, chunk) if chunk is not None else _with_chunk(df, ts, chunk_seconds)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(value).alias("v")))
    order = [F.col(ts).asc() if forward else F.col(ts).desc()]
    if tiebreak:
        order.append(F.col(tiebreak).asc())
    w = (Window.partitionBy(*keys, _CHUNK).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_k", known).withColumn("_local", F.last("_k", ignorenulls=True).over(w))
    pick = F.max_by if forward else F.min_by
    summary = (d.filter(F.col("_k").isNotNull()).groupBy(*keys, _CHUNK)
               .agg(pick("_k", F.col(ts)).alias("_edge")))
    chunk_order = F.col(_CHUNK).asc() if forward else F.col(_CHUNK).desc()
    ws = (Window.partitionBy(*keys).orderBy(chunk_order)
          .rowsBetween(Window.unboundedPreceding, -1))
    # Every chunk needs a carry, including chunks with no known value.
    chunks = d.select(*keys, _CHUNK).distinct()
    summary = (chunks.join(summary.hint("merge"), [*keys, _CHUNK], "left")
               .select(*keys, _CHUNK, F.last("_edge", ignorenulls=True).over(ws).alias("_carry")))
    d = d.join(summary.hint("merge"), [*keys, _CHUNK], "left")
    got = F.coalesce(F.col("_local"), F.col("_carry"))
    return d.select(*df.columns, got["t"].alias(prefix + "ts"), got["v"].alias(prefix + "value"))
