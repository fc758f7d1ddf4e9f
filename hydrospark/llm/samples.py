"""Bounded random samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, size: int, seed: int = 11) -> pa.Table:
    """About ``size`` rows of ``rows`` (1.1 times as many at most), chosen by a hash of doc_id, in doc_id order.

    With fewer rows than ``size``, all of them. Reruns choose the same rows.
    """
    total = rows.select("doc_id").count()
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) * 2.0 ** -53
    return rows.where(draw <= size / max(total, 1)).limit(size + size // 10).toArrow().sort_by("doc_id")


def even_sample(rows: DataFrame, label: str, size: int, seed: int = 11) -> pa.Table:
    """Like ``labelled_sample``, but with equally many rows of each value of ``label``, so that rare ones are learned.

    Values with fewer rows than their part give all of them, and the others share what is left.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    left, part = size, {}
    for k, value in enumerate(sorted(counts, key=lambda v: (counts[v], v))):
        part[value] = min(counts[value], left / (len(counts) - k))
        left -= part[value]
    if not part:
        return rows.limit(0).toArrow()
    shares = F.create_map(*[F.lit(x) for value in part for x in (value, part[value] / counts[value])])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) * 2.0 ** -53
    return rows.where(draw <= shares[F.col(label)]).limit(size + size // 10).toArrow().sort_by("doc_id")
