"""Basin daily jobs: rain fractions, climatologies, matrices, completeness,
descriptive statistics, trends, lags, rolling windows, calendar features,
scaling and chronological splits.

Basin records hold one row per basin and date once repeats are dropped, so
every per-basin window here is bounded by the number of days in a record
(about 14,000 for the longest records), whatever the number of basins.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import clean_flow
from hydrospark.functions.distributions import t_pvalue
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables

FEATURE_VARIABLES = ["prcp_mm", "tmax_c", "streamflow_cfs"]


def basin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct basin days with streamflow cleaned (null, NaN and negatives as NULL)."""
    b = Tables(spark, data_dir).basin_daily.dropDuplicates(["basin_id", "date"])
    return b.withColumn("streamflow_cfs", clean_flow("streamflow_cfs"))


def _w(order: str = "date"):
    return Window.partitionBy("basin_id").orderBy(order)


def cumulative_rain_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running share of each calendar year's rain reached by each day, per basin."""
    b = basin_days(spark, data_dir).withColumn("p", F.coalesce("prcp_mm", F.lit(0.0)))
    wy = Window.partitionBy("basin_id", F.year("date")).orderBy("date")
    cum = F.sum("p").over(wy.rowsBetween(Window.unboundedPreceding, 0))
    tot = F.sum("p").over(Window.partitionBy("basin_id", F.year("date")))
    return b.select("basin_id", "date", cum.alias("cum_mm"),
                    F.when(tot != 0, cum / tot).alias("fraction"))


CLIMATOLOGY_GROUPINGS = {"month": F.month, "weekday": F.weekday, "doy": F.dayofyear}


def climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median and sample std of daily rain and flow by calendar
    month, weekday (Monday = 0) and day of year, per basin."""
    b = basin_days(spark, data_dir)
    long = b.select("basin_id", "date", F.explode(F.array(
        F.struct(F.lit("prcp_mm").alias("variable"), F.col("prcp_mm").alias("x")),
        F.struct(F.lit("streamflow_cfs").alias("variable"), F.col("streamflow_cfs").alias("x")))).alias("v"))
    long = long.select("basin_id", "date", "v.variable", "v.x").filter(F.col("x").isNotNull())
    by = F.explode(F.array(*[F.struct(F.lit(k).alias("by"), fn("date").alias("period"))
                             for k, fn in CLIMATOLOGY_GROUPINGS.items()]))
    g = long.select("basin_id", "variable", "x", by.alias("g")).select("basin_id", "variable", "x", "g.*")
    return g.groupBy("basin_id", "variable", "by", "period").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.median("x").alias("median"),
        F.stddev_samp("x").alias("std")).select(
        "basin_id", "variable", "by", F.col("period").cast("int"), "n", "mean", "median", "std")


def year_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain totals per basin and year with one column per calendar month."""
    b = basin_days(spark, data_dir)
    months = list(range(1, 13))
    b = b.withColumn("m", F.month("date"))
    p = b.groupBy("basin_id", F.year("date").cast("int").alias("year")).pivot("m", months).agg(F.sum("prcp_mm"))
    return p.select("basin_id", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in months])


def completeness_report(spark: SparkSession, data_dir: str, start: str = "1980-01-01",
                        end: str = "2023-12-31", minimum: float = 0.8) -> DataFrame:
    """Share of expected days in [start, end] with every variable present, per basin."""
    b = Tables(spark, data_dir).basin_daily.dropDuplicates(["basin_id", "date"])
    f = F.col("streamflow_cfs")
    complete = (F.col("prcp_mm").isNotNull() & ~F.isnan("prcp_mm") & F.col("tmax_c").isNotNull()
                & ~F.isnan("tmax_c") & F.col("tmin_c").isNotNull() & ~F.isnan("tmin_c")
                & f.isNotNull() & ~F.isnan(f) & (f >= 0))
    in_range = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    expected = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    a = b.groupBy("basin_id").agg(F.count_if(F.coalesce(complete & in_range, F.lit(False))).alias("complete_days"))
    c = F.col("complete_days") / F.lit(float(expected))
    return a.select("basin_id", "complete_days", F.lit(expected).cast("int").alias("expected_days"),
                    c.alias("completeness"), (c >= minimum).alias("meets"))


def _long_vars(b: DataFrame, variables) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x")) for v in variables])
    return b.select("basin_id", "date", F.explode(arr).alias("v")).select("basin_id", "date", "v.variable", "v.x")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per basin and variable."""
    b = basin_days(spark, data_dir)
    long = _long_vars(b, ["prcp_mm", "tmax_c", "tmin_c", "streamflow_cfs"]).withColumn("x", F.expr(
        "CASE WHEN isnan(x) THEN NULL ELSE x END")).filter(F.col("x").isNotNull())
    a = long.groupBy("basin_id", "variable").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.percentile("x", [0.25, 0.5, 0.75]).alias("q"), F.max("x").alias("max"))
    return a.select("basin_id", "variable", "count", "mean", "std", "min", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of yearly rain totals over complete calendar years,
    with r, the slope's standard error and a two-sided p-value."""
    b = basin_days(spark, data_dir)
    y = (b.groupBy("basin_id", F.year("date").alias("year"))
         .agg(F.count("*").alias("days"), F.sum("prcp_mm").alias("total")))
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    y = y.filter(F.col("days") == F.when(leap, 366).otherwise(365)).withColumn("year", F.col("year").cast("double"))
    a = y.groupBy("basin_id").agg(
        F.count("*").alias("n"), F.avg("year").alias("mx"), F.avg("total").alias("my"),
        (F.var_pop("year") * F.count("*")).alias("sxx"), (F.var_pop("total") * F.count("*")).alias("syy"),
        (F.covar_pop("year", "total") * F.count("*")).alias("sxy")).filter(F.col("n") >= 3)
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    a = a.select("basin_id", "n", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                 F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"), "sxx", "syy")
    se = F.when(F.col("sxx") > 0, F.sqrt(F.greatest(1 - F.col("r") ** 2, F.lit(0.0)) * F.col("syy")
                                         / F.col("sxx") / (F.col("n") - 2)))
    a = a.withColumn("stderr", se)
    tstat = F.when(F.col("stderr") > 0, F.col("slope") / F.col("stderr")).when(
        F.col("r").isNotNull() & (F.abs("r") == 1), F.lit(float("inf")))
    return a.select("basin_id", F.col("n").cast("int").alias("years"), "slope", "intercept", "r", "stderr",
                    t_pvalue(tstat, F.col("n") - 2).alias("p_value"))


def lagged_correlation(spark: SparkSession, data_dir: str, lags=(0, 30, 60, 90)) -> DataFrame:
    """Correlation of rain at row i with streamflow at row i + lag, per basin."""
    b = basin_days(spark, data_dir)
    b = b.select("basin_id", "prcp_mm", *[F.lead("streamflow_cfs", k).over(_w()).alias(f"_y{k}") for k in lags])
    x = b.select("basin_id", "prcp_mm", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"_y{k}").alias("y")) for k in lags]))
        .alias("l")).select("basin_id", "prcp_mm", "l.lag", "l.y")
    x = x.filter(F.col("prcp_mm").isNotNull() & F.col("y").isNotNull())
    den = F.sqrt(F.var_pop("prcp_mm") * F.var_pop("y"))
    a = x.groupBy("basin_id", "lag").agg(F.count("*").alias("n"),
                                         F.when(den > 0, F.covar_pop("prcp_mm", "y") / den).alias("r"))
    return a.filter(F.col("n") >= 2).select("basin_id", F.col("lag").cast("int"), "n", "r")


def lag_features(spark: SparkSession, data_dir: str, lags=(1, 2, 3, 7, 365)) -> DataFrame:
    """Row lags of flow and rain and first and seasonal differences of flow."""
    b = basin_days(spark, data_dir)
    cols = [F.lag("streamflow_cfs", k).over(_w()).alias(f"flow_lag_{k}") for k in lags]
    cols += [F.lag("prcp_mm", k).over(_w()).alias(f"prcp_lag_{k}") for k in lags]
    x = b.select("basin_id", "date", "streamflow_cfs", *cols)
    return x.select("basin_id", "date", *[f"flow_lag_{k}" for k in lags], *[f"prcp_lag_{k}" for k in lags],
                    (F.col("streamflow_cfs") - F.col("flow_lag_1")).alias("flow_diff_1"),
                    (F.col("streamflow_cfs") - F.col("flow_lag_365")).alias("flow_diff_365"))


def rolling_stats(spark: SparkSession, data_dir: str, windows=(3, 7, 30)) -> DataFrame:
    """Trailing sum, mean and sample std of flow over n rows, NULL unless all n
    rows exist and hold a value."""
    b = basin_days(spark, data_dir)
    cols = []
    for n in windows:
        fr = _w().rowsBetween(1 - n, 0)
        ok = F.count("streamflow_cfs").over(fr) == n
        cols += [F.when(ok, F.sum("streamflow_cfs").over(fr)).alias(f"_s{n}"),
                 F.when(ok, F.avg("streamflow_cfs").over(fr)).alias(f"_m{n}"),
                 F.when(ok, F.stddev_samp("streamflow_cfs").over(fr)).alias(f"_d{n}")]
    b = b.select("basin_id", "date", *cols)
    outs = [F.struct(F.lit(n).alias("n"), F.col(f"_s{n}").alias("sum"), F.col(f"_m{n}").alias("mean"),
                     F.col(f"_d{n}").alias("std")) for n in windows]
    x = b.select("basin_id", "date", F.explode(F.array(*outs)).alias("r"))
    return x.select("basin_id", "date", F.col("r.n").cast("int").alias("n"), "r.sum", "r.mean", "r.std")


def antecedent_rain(spark: SparkSession, data_dir: str, windows=(1, 3, 7, 14)) -> DataFrame:
    """Rain over the previous n rows (current excluded), NULL with fewer than n earlier rows."""
    b = basin_days(spark, data_dir).withColumn("p", F.coalesce("prcp_mm", F.lit(0.0)))
    rn = F.row_number().over(_w())
    b = b.withColumn("_rn", rn)
    cols = [F.when(F.col("_rn") > n, F.sum("p").over(_w().rowsBetween(-n, -1))).alias(f"antecedent_{n}")
            for n in windows]
    return b.select("basin_id", "date", *cols)


def calendar_columns(date: Column) -> list[Column]:
    m = F.month(date)
    doy = F.dayofyear(date)
    ang = F.lit(2 * 3.141592653589793) * doy / F.lit(365.0)
    return [F.year(date).alias("year"), m.alias("month"), F.dayofmonth(date).alias("day"), doy.alias("doy"),
            F.weekday(date).alias("weekday"), ((m % 12 + 3) / 3).cast("int").alias("season"),
            F.sin(ang).alias("doy_sin"), F.cos(ang).alias("doy_cos"), m.between(6, 9).alias("monsoon")]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts, season, cyclic day-of-year terms and monsoon flag per basin day."""
    b = Tables(spark, data_dir).basin_daily.select("basin_id", "date").distinct()
    return b.select("basin_id", "date", *calendar_columns(F.col("date")))


def scale_features(spark: SparkSession, data_dir: str, variables=FEATURE_VARIABLES) -> DataFrame:
    """Standard, min-max and robust scaling of daily variables per basin, over
    the whole record ('global') or per calendar month ('month')."""
    b = basin_days(spark, data_dir)
    long = _long_vars(b, variables)
    long = long.select("basin_id", "date", "variable", "x", F.explode(F.array(
        F.struct(F.lit("global").alias("scope"), F.lit(0).alias("k")),
        F.struct(F.lit("month").alias("scope"), F.month("date").alias("k")))).alias("s")) \
        .select("basin_id", "date", "variable", "x", "s.scope", "s.k")
    keys = ["basin_id", "variable", "scope", "k"]
    st = long.groupBy(*keys).agg(
        F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.percentile("x", [0.25, 0.5, 0.75]).alias("q"))
    j = long.join(st, keys)
    sd = F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))
    iqr = F.col("q")[2] - F.col("q")[0]
    iqr = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    mm = F.when(F.col("hi") == F.col("lo"), F.when(F.col("x").isNotNull(), F.lit(0.0))) \
        .otherwise((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return j.select("basin_id", "date", "variable", "scope", F.col("x").alias("value"),
                    ((F.col("x") - F.col("mu")) / sd).alias("standard"), mm.alias("minmax"),
                    ((F.col("x") - F.col("q")[1]) / iqr).alias("robust"))


def _split_positions(b: DataFrame) -> DataFrame:
    """Adds position ``_pos`` (1-based) and row count ``_n`` per basin, in date order."""
    return b.withColumn("_pos", F.row_number().over(_w())).withColumn(
        "_n", F.count("*").over(Window.partitionBy("basin_id")))


def _floor_share(n: Column, share: float) -> Column:
    """floor(share * n) in exact arithmetic (0.7 * 5410 is 3787, not 3786.999...)."""
    q = Fraction(str(share)).limit_denominator(10_000)
    return F.floor(n * F.lit(q.numerator) / F.lit(q.denominator))


def _fraction_split(train: float = 0.7, test: float = 0.2) -> Column:
    n = F.col("_n")
    return (F.when(F.col("_pos") <= _floor_share(n, train), "train")
            .when(F.col("_pos") > n - _floor_share(n, test), "test").otherwise("validation"))


def complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    b = basin_days(spark, data_dir)
    return b.filter(F.col("prcp_mm").isNotNull() & F.col("tmax_c").isNotNull()
                    & F.col("streamflow_cfs").isNotNull())


def chronological_split(spark: SparkSession, data_dir: str, cuts=("2010-01-01", "2015-01-01")) -> DataFrame:
    """Train / validation / test labels of complete basin days, by position
    (70 / 10 / 20 percent) and by cut dates."""
    b = _split_positions(complete_days(spark, data_dir))
    c1, c2 = (F.lit(c).cast("date") for c in cuts)
    by_date = F.when(F.col("date") < c1, "train").when(F.col("date") < c2, "validation").otherwise("test")
    x = b.select("basin_id", "date", F.explode(F.array(
        F.struct(F.lit("fraction").alias("mode"), _fraction_split().alias("split")),
        F.struct(F.lit("dates").alias("mode"), by_date.alias("split")))).alias("s"))
    return x.select("s.mode", "basin_id", "date", "s.split")


def fitted_scaler_stats(spark: SparkSession, data_dir: str, variables=FEATURE_VARIABLES) -> DataFrame:
    """Per basin and variable: mean and sample std over training rows only (std 0 becomes 1)."""
    b = _split_positions(complete_days(spark, data_dir)).withColumn("split", _fraction_split())
    long = _long_vars(b.filter(F.col("split") == "train"), variables)
    st = long.groupBy("basin_id", "variable").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    return st.withColumn("std", F.when(F.coalesce(F.col("std"), F.lit(0.0)) == 0, F.lit(1.0))
                         .otherwise(F.col("std")))


def train_fitted_scaler(spark: SparkSession, data_dir: str, variables=FEATURE_VARIABLES) -> DataFrame:
    """Scale every complete row with statistics fitted on its basin's training
    rows, and invert the scaling."""
    b = _split_positions(complete_days(spark, data_dir)).withColumn("split", _fraction_split())
    long = b.select("basin_id", "date", "split", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("x")) for v in variables])).alias("v")) \
        .select("basin_id", "date", "split", "v.variable", "v.x")
    j = long.join(fitted_scaler_stats(spark, data_dir, variables), ["basin_id", "variable"])
    scaled = (F.col("x") - F.col("mean")) / F.col("std")
    return j.select("basin_id", "date", "variable", "split", scaled.alias("scaled"),
                    (scaled * F.col("std") + F.col("mean")).alias("restored"))


def write_fitted_scaler(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the fitted statistics per basin and variable and return the scaled rows."""
    publish(fitted_scaler_stats(spark, data_dir), product_folder(spark, out_dir), "scaler_stats")
    return train_fitted_scaler(spark, data_dir)


def basin_training_set(spark: SparkSession, data_dir: str, lookback: int = 30) -> DataFrame:
    """Training samples for a daily basin model: for each complete day with
    ``lookback`` complete days before it, the window of rain, temperatures
    and flow (oldest first), the basin's static attributes (median-imputed,
    standardized) and the day's flow as the target."""
    from hydrospark.plans.attributes import ATTRS, _standard_features

    b = basin_days(spark, data_dir)
    dyn = ["prcp_mm", "tmax_c", "tmin_c", "streamflow_cfs"]
    ok = F.lit(True)
    for c in dyn:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    w = _w()
    fr = w.rowsBetween(-lookback, -1)
    x = b.select("basin_id", "date", F.col("streamflow_cfs").alias("target"), ok.cast("int").alias("_ok"),
                 F.collect_list(F.array(*[F.col(c) for c in dyn])).over(fr).alias("window"),
                 F.sum(ok.cast("int")).over(fr).alias("_wok"),
                 F.lag("date", lookback).over(w).alias("_first"))
    x = x.filter((F.col("_ok") == 1) & (F.col("_wok") == lookback)
                 & (F.datediff("date", "_first") == lookback))
    static = _standard_features(spark, data_dir).select("basin_id", F.array(*ATTRS).alias("static"))
    return x.join(static, "basin_id").select("basin_id", "date", "window", "static", "target")


# Reference SQL (DuckDB) for the basin jobs, used by the test suite.

_DAYS = """
bd AS (
  SELECT DISTINCT basin_id, date, prcp_mm, tmax_c, tmin_c,
         CASE WHEN streamflow_cfs IS NULL OR isnan(streamflow_cfs) OR streamflow_cfs < 0 THEN NULL
              ELSE streamflow_cfs END AS streamflow_cfs
  FROM basin_daily
)"""

CUMULATIVE_RAIN_FRACTION_SQL = f"""WITH {_DAYS.strip()},
c AS (
  SELECT basin_id, date, sum(coalesce(prcp_mm, 0)) OVER (PARTITION BY basin_id, year(date) ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_mm,
         sum(coalesce(prcp_mm, 0)) OVER (PARTITION BY basin_id, year(date)) AS tot
  FROM bd
)
SELECT basin_id, date, cum_mm, CASE WHEN tot <> 0 THEN cum_mm / tot END AS fraction FROM c"""

CLIMATOLOGY_SQL = f"""WITH {_DAYS.strip()},
l AS (
  SELECT basin_id, date, 'prcp_mm' AS variable, prcp_mm AS x FROM bd
  UNION ALL SELECT basin_id, date, 'streamflow_cfs', streamflow_cfs FROM bd
),
g AS (
  SELECT basin_id, variable, 'month' AS "by", month(date) AS period, x FROM l WHERE x IS NOT NULL
  UNION ALL SELECT basin_id, variable, 'weekday', isodow(date) - 1, x FROM l WHERE x IS NOT NULL
  UNION ALL SELECT basin_id, variable, 'doy', dayofyear(date), x FROM l WHERE x IS NOT NULL
)
SELECT basin_id, variable, "by", CAST(period AS INTEGER) AS period, count(x) AS n, avg(x) AS mean,
       median(x) AS median, stddev_samp(x) AS std
FROM g GROUP BY ALL"""

YEAR_MONTH_MATRIX_SQL = f"""WITH {_DAYS.strip()}
SELECT basin_id, CAST(year(date) AS INTEGER) AS year,
       {", ".join(f"sum(prcp_mm) FILTER (WHERE month(date) = {m}) AS m{m:02d}" for m in range(1, 13))}
FROM bd GROUP BY 1, 2"""

COMPLETENESS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM basin_daily),
a AS (
  SELECT basin_id, count(*) FILTER (WHERE date BETWEEN DATE '1980-01-01' AND DATE '2023-12-31'
           AND prcp_mm IS NOT NULL AND NOT isnan(prcp_mm) AND tmax_c IS NOT NULL AND NOT isnan(tmax_c)
           AND tmin_c IS NOT NULL AND NOT isnan(tmin_c) AND streamflow_cfs IS NOT NULL
           AND NOT isnan(streamflow_cfs) AND streamflow_cfs >= 0) AS complete_days
  FROM d GROUP BY 1
)
SELECT basin_id, complete_days, CAST(16071 AS INTEGER) AS expected_days, complete_days / 16071.0 AS completeness,
       complete_days / 16071.0 >= 0.8 AS meets
FROM a"""

DESCRIBE_COLUMNS_SQL = f"""WITH {_DAYS.strip()},
l AS (
  SELECT basin_id, 'prcp_mm' AS variable, prcp_mm AS x FROM bd
  UNION ALL SELECT basin_id, 'tmax_c', tmax_c FROM bd
  UNION ALL SELECT basin_id, 'tmin_c', tmin_c FROM bd
  UNION ALL SELECT basin_id, 'streamflow_cfs', streamflow_cfs FROM bd
),
v AS (SELECT * FROM l WHERE x IS NOT NULL AND NOT isnan(x))
SELECT basin_id, variable, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY 1, 2"""

LAGGED_CORRELATION_SQL = f"""WITH {_DAYS.strip()},
p AS (
  SELECT basin_id, prcp_mm AS x, lg.lag,
         CASE lg.lag WHEN 0 THEN streamflow_cfs
                     WHEN 30 THEN lead(streamflow_cfs, 30) OVER w WHEN 60 THEN lead(streamflow_cfs, 60) OVER w
                     ELSE lead(streamflow_cfs, 90) OVER w END AS y
  FROM bd, (SELECT unnest([0, 30, 60, 90]) AS lag) lg
  WINDOW w AS (PARTITION BY basin_id, lg.lag ORDER BY date)
)
SELECT basin_id, CAST(lag AS INTEGER) AS lag, count(*) AS n,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

LAG_FEATURES_SQL = f"""WITH {_DAYS.strip()},
l AS (
  SELECT basin_id, date, streamflow_cfs AS q,
         {", ".join(f"lag(streamflow_cfs, {k}) OVER w AS flow_lag_{k}" for k in (1, 2, 3, 7, 365))},
         {", ".join(f"lag(prcp_mm, {k}) OVER w AS prcp_lag_{k}" for k in (1, 2, 3, 7, 365))}
  FROM bd WINDOW w AS (PARTITION BY basin_id ORDER BY date)
)
SELECT basin_id, date, {", ".join(f"flow_lag_{k}" for k in (1, 2, 3, 7, 365))},
       {", ".join(f"prcp_lag_{k}" for k in (1, 2, 3, 7, 365))},
       q - flow_lag_1 AS flow_diff_1, q - flow_lag_365 AS flow_diff_365
FROM l"""

ROLLING_STATS_SQL = f"""WITH {_DAYS.strip()},
r AS (
  {" UNION ALL ".join(f'''SELECT basin_id, date, {n} AS n,
         CASE WHEN count(streamflow_cfs) OVER w{n} = {n} THEN sum(streamflow_cfs) OVER w{n} END AS sum,
         CASE WHEN count(streamflow_cfs) OVER w{n} = {n} THEN avg(streamflow_cfs) OVER w{n} END AS mean,
         CASE WHEN count(streamflow_cfs) OVER w{n} = {n} THEN stddev_samp(streamflow_cfs) OVER w{n} END AS std
  FROM bd WINDOW w{n} AS (PARTITION BY basin_id ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)'''
                  for n in (3, 7, 30))}
)
SELECT basin_id, date, CAST(n AS INTEGER) AS n, sum, mean, std FROM r"""

ANTECEDENT_RAIN_SQL = f"""WITH {_DAYS.strip()},
r AS (SELECT *, row_number() OVER (PARTITION BY basin_id ORDER BY date) AS rn FROM bd)
SELECT basin_id, date,
       {", ".join(f'''CASE WHEN rn > {n} THEN sum(coalesce(prcp_mm, 0)) OVER (PARTITION BY basin_id ORDER BY date
                  ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS antecedent_{n}''' for n in (1, 3, 7, 14))}
FROM r"""

CALENDAR_FEATURES_SQL = """
SELECT DISTINCT basin_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofyear(date) AS INTEGER) AS doy,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST((month(date) % 12 + 3) // 3 AS INTEGER) AS season,
       sin(2 * pi() * dayofyear(date) / 365.0) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.0) AS doy_cos,
       month(date) BETWEEN 6 AND 9 AS monsoon
FROM basin_daily"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {_DAYS.strip()},
c AS (
  SELECT basin_id, date, row_number() OVER (PARTITION BY basin_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY basin_id) AS n
  FROM bd WHERE prcp_mm IS NOT NULL AND tmax_c IS NOT NULL AND streamflow_cfs IS NOT NULL
)
SELECT 'fraction' AS mode, basin_id, date,
       CASE WHEN pos <= floor(n * 0.7) THEN 'train' WHEN pos > n - floor(n * 0.2) THEN 'test'
            ELSE 'validation' END AS split
FROM c
UNION ALL
SELECT 'dates', basin_id, date, CASE WHEN date < DATE '2010-01-01' THEN 'train'
                                     WHEN date < DATE '2015-01-01' THEN 'validation' ELSE 'test' END
FROM c"""

SCALE_FEATURES_SQL = f"""WITH {_DAYS.strip()},
l AS (
  SELECT basin_id, date, 'prcp_mm' AS variable, prcp_mm AS x FROM bd
  UNION ALL SELECT basin_id, date, 'tmax_c', tmax_c FROM bd
  UNION ALL SELECT basin_id, date, 'streamflow_cfs', streamflow_cfs FROM bd
),
s AS (
  SELECT basin_id, date, variable, x, 'global' AS scope, 0 AS k FROM l
  UNION ALL SELECT basin_id, date, variable, x, 'month', month(date) FROM l
),
st AS (
  SELECT basin_id, variable, scope, k, avg(x) AS mu, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
  FROM s GROUP BY ALL
)
SELECT s.basin_id, s.date, s.variable, s.scope, s.x AS value,
       (s.x - mu) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS standard,
       CASE WHEN hi = lo THEN CASE WHEN s.x IS NOT NULL THEN 0.0 END ELSE (s.x - lo) / (hi - lo) END AS minmax,
       (s.x - q2) / CASE WHEN q3 - q1 = 0 THEN 1 ELSE q3 - q1 END AS robust
FROM s JOIN st USING (basin_id, variable, scope, k)"""

TRAIN_FITTED_SCALER_SQL = f"""WITH {_DAYS.strip()},
c AS (
  SELECT *, row_number() OVER (PARTITION BY basin_id ORDER BY date) AS pos, count(*) OVER (PARTITION BY basin_id) AS n
  FROM bd WHERE prcp_mm IS NOT NULL AND tmax_c IS NOT NULL AND streamflow_cfs IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN pos <= floor(n * 0.7) THEN 'train' WHEN pos > n - floor(n * 0.2) THEN 'test'
                 ELSE 'validation' END AS split FROM c
),
l AS (
  SELECT basin_id, date, split, 'prcp_mm' AS variable, prcp_mm AS x FROM s
  UNION ALL SELECT basin_id, date, split, 'tmax_c', tmax_c FROM s
  UNION ALL SELECT basin_id, date, split, 'streamflow_cfs', streamflow_cfs FROM s
),
f AS (
  SELECT basin_id, variable, avg(x) AS m,
         CASE WHEN coalesce(stddev_samp(x), 0) = 0 THEN 1 ELSE stddev_samp(x) END AS sd
  FROM l WHERE split = 'train' GROUP BY 1, 2
)
SELECT l.basin_id, l.date, l.variable, l.split, (x - m) / sd AS scaled, ((x - m) / sd) * sd + m AS restored
FROM l JOIN f USING (basin_id, variable)"""
