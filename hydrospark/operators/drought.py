"""Standardized index of accumulated monthly flow and its wet/dry classes.

The index ranks each month's accumulated flow among the same calendar month
of other years (an empirical, distribution-free index), so the per-window
partition is (series, calendar month): one row per year, bounded by record
length however many series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import col_, inverse_normal

INDEX_SCALES = [1, 3, 6, 12]

# Wet and dry classes of the index: (lower bound, label), highest first; below the last bound
# the value is "Extremely Dry".
INDEX_CLASSES = [
    (1.5, "Very Wet"),
    (1.0, "Moderately Wet"),
    (0.5, "Mildly Wet"),
    (-0.49, "Normal"),
    (-0.99, "Mildly Dry"),
    (-1.49, "Moderately Dry"),
    (-1.99, "Severely Dry"),
]
DRIEST_CLASS = "Extremely Dry"


def monthly_means(df: DataFrame, keys: Sequence[str], date: str, value: str,
                  name: str = "monthly_flow") -> DataFrame:
    """Mean of non-null ``value`` per key and calendar month (``month`` = first
    day); months without a value are absent."""
    keys = list(keys)
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*keys, F.trunc(F.col(date), "month").alias("month"))
            .agg(F.avg(value).alias(name)))


def standardized_index(monthly: DataFrame, keys: Sequence[str], scales: Sequence[int] = INDEX_SCALES,
                       value: str = "monthly_flow") -> DataFrame:
    """Per key, month and scale: ``acc`` (sum of the ``scale`` latest monthly
    rows, NULL until that many exist) and ``ssi`` = inverse normal of
    rank / (n + 1), ranked within the calendar month with ties at the top rank."""
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy("month")
    cols = []
    for s in scales:
        fr = order.rowsBetween(1 - s, 0)
        cols.append(F.struct(F.lit(s).alias("scale"),
                             F.when(F.count(value).over(fr) == s, F.sum(value).over(fr)).alias("acc")))
    # Window values are computed first; the explode then only reshapes them.
    m = monthly.select(*keys, "month", value, *[c.alias(f"_s{i}") for i, c in enumerate(cols)])
    m = m.select(*keys, "month", value,
                 F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(cols))])).alias("a"))
    m = m.select(*keys, "month", value, F.col("a.scale").cast("int").alias("scale"), "a.acc")
    m = m.filter(F.col("acc").isNotNull())
    cal = Window.partitionBy(*keys, "scale", F.month("month"))
    top_rank = F.count("*").over(cal.orderBy("acc").rangeBetween(Window.unboundedPreceding, 0))
    n = F.count("*").over(cal)
    # The rank becomes a column first; the polynomial below would otherwise repeat its windows at each mention.
    ranked = m.select(*keys, "month", "scale", value, "acc", top_rank.alias("top_rank"), n.alias("n_ranked"))
    return ranked.select(*keys, "month", "scale", value, "acc",
                         inverse_normal(F.col("top_rank") / (F.col("n_ranked") + F.lit(1))).alias("ssi"))


def index_class(ssi) -> Column:
    """Wet/dry label of an index value; values between cut-offs fall to the lower class."""
    z = col_(ssi)
    out = None
    for bound, label in INDEX_CLASSES:
        out = F.when(z >= bound, label) if out is None else out.when(z >= bound, label)
    return F.when(z.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(DRIEST_CLASS))


def interpolate(x, xs, ys) -> Column:
    """Piecewise-linear interpolation of ``x`` on sorted knot arrays ``xs``/``ys``,
    held at the end values outside the knots (as ``numpy.interp``)."""
    x, xs, ys = col_(x), col_(xs), col_(ys)
    n = F.size(xs)

    def step(acc, i):
        x0, x1, y0, y1 = xs[i], xs[i + 1], ys[i], ys[i + 1]
        seg = F.when((x >= x0) & (x <= x1),
                     F.when(x1 == x0, y0).otherwise(y0 + (y1 - y0) * (x - x0) / (x1 - x0)))
        return F.coalesce(acc, seg)

    inner = F.aggregate(F.sequence(F.lit(0), n - 2), F.lit(None).cast("double"), step)
    return (F.when(x.isNull() | (n == 0), F.lit(None).cast("double"))
            .when(x <= xs[0], ys[0]).when(x >= xs[n - 1], ys[n - 1]).otherwise(inner))
