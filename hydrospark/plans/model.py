"""Model-forecast jobs: complete cycles, stitched traces, path checks, stage
forecasts through the rating, and verification against observed flow.

Observed hourly flow is the mean of deduplicated valid discharge readings per
site and UTC hour; sites map to model reaches through ``gauge_sites.reach_id``
and model flow is converted from m3/s to cfs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import CFS_PER_CMS, DISCHARGE, DOUBLE_EPS, floor_time
from hydrospark.operators.grid import time_grid
from hydrospark.operators.observations import hourly_mean
from hydrospark.operators.rating import latest_curves, rate_flows
from hydrospark.plans.common_sql import KEPT_READINGS
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables

FORECAST_LEADS = 18


# --- shared pieces --------------------------------------------------------------------------

def reach_sites(sites: DataFrame) -> DataFrame:
    return sites.filter(F.col("reach_id").isNotNull()).select("site_id", F.col("reach_id").alias("feature_id"))


def observed_hourly(readings: DataFrame) -> DataFrame:
    """(site_id, hour, observed_cfs): mean valid discharge per site and UTC hour."""
    return hourly_mean(readings, DISCHARGE).withColumnRenamed("value", "observed_cfs")


def analysis_hourly(model: DataFrame, sites: DataFrame) -> DataFrame:
    """(site_id, hour, model_cfs): lead-0 flow per site and hour, mean over repeated rows."""
    a = (model.filter(F.col("lead_time_hours") == 0)
         .groupBy("feature_id", F.col("valid_time").alias("hour"))
         .agg((F.avg("streamflow_cms") * CFS_PER_CMS).alias("model_cfs")))
    return a.join(reach_sites(sites), "feature_id").select("site_id", "hour", "model_cfs")


def matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where lead-0 model flow and observed flow are both present, per site."""
    t = Tables(spark, data_dir)
    a = analysis_hourly(t.model_flow, t.gauge_sites).filter(F.col("model_cfs").isNotNull())
    return a.join(observed_hourly(t.readings), ["site_id", "hour"])


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct model rows with flow, paired with the observed hour at valid time."""
    t = Tables(spark, data_dir)
    m = (t.model_flow.distinct().filter(F.col("streamflow_cms").isNotNull())
         .join(reach_sites(t.gauge_sites), "feature_id")
         .withColumn("model_cfs", F.col("streamflow_cms") * CFS_PER_CMS))
    obs = observed_hourly(t.readings)
    return m.join(obs.withColumnRenamed("hour", "valid_time"), ["site_id", "valid_time"])


def _default_time(df: DataFrame, col: str, how: str = "max"):
    """A scalar bound taken from the data when the caller gives none."""
    return df.agg(getattr(F, how)(col)).first()[0]


def complete_cycles(model: DataFrame, leads: int = FORECAST_LEADS) -> DataFrame:
    """(feature_id, init_time) of short-range cycles holding every lead 1..``leads``."""
    s = model.filter((F.col("data_type") == "short_range") & F.col("lead_time_hours").between(1, leads))
    return (s.groupBy("feature_id", "init_time")
            .agg(F.count_distinct("lead_time_hours").alias("n"))
            .filter(F.col("n") == leads).select("feature_id", "init_time"))


def _latest_complete(model: DataFrame, as_of, lookback_days: int = 3, leads: int = FORECAST_LEADS):
    c = complete_cycles(model, leads)
    lo = F.lit(as_of) - F.make_dt_interval(F.lit(lookback_days))
    c = c.filter((F.col("init_time") <= F.lit(as_of)) & (F.col("init_time") >= lo))
    return c.groupBy("feature_id").agg(F.max("init_time").alias("init_time"))


# --- cycles, traces and paths ---------------------------------------------------------------

def latest_complete_cycle(spark: SparkSession, data_dir: str, as_of=None, leads: int = FORECAST_LEADS,
                          lookback_days: int = 3) -> DataFrame:
    """Per reach, the newest cycle at or before ``as_of`` (within the lookback)
    holding every lead 1..18. ``as_of`` defaults to the newest cycle in the archive."""
    m = Tables(spark, data_dir).model_flow
    if as_of is None:
        as_of = _default_time(m.filter(F.col("data_type") == "short_range"), "init_time")
    return (_latest_complete(m, as_of, lookback_days, leads)
            .select("feature_id", "init_time", F.lit(leads).cast("int").alias("leads")))


def stitch_forecast_issues(spark: SparkSession, data_dir: str, leads: int = FORECAST_LEADS) -> DataFrame:
    """One trace per reach: lead 1 of every earlier cycle, then the whole latest
    cycle; the latest init time wins a shared valid time."""
    m = Tables(spark, data_dir).model_flow.distinct().filter(F.col("data_type") == "short_range")
    latest = m.groupBy("feature_id").agg(F.max("init_time").alias("_last"))
    k = m.join(latest, "feature_id").filter(
        ((F.col("init_time") == F.col("_last")) & F.col("lead_time_hours").between(1, leads))
        | ((F.col("init_time") < F.col("_last")) & (F.col("lead_time_hours") == 1)))
    best = k.groupBy("feature_id", "valid_time").agg(
        F.max_by(F.struct("init_time", "lead_time_hours", "streamflow_cms"), "init_time").alias("b"))
    return best.select("feature_id", "valid_time", "b.init_time", "b.lead_time_hours", "b.streamflow_cms")


def fixed_lead_series(spark: SparkSession, data_dir: str, lead: int = 1) -> DataFrame:
    """One hourly series per reach from a single lead of every cycle (latest init wins)."""
    m = Tables(spark, data_dir).model_flow.filter(F.col("lead_time_hours") == lead).distinct()
    best = m.groupBy("feature_id", "valid_time").agg(
        F.max_by(F.struct("init_time", "streamflow_cms"), "init_time").alias("b"))
    return best.select("feature_id", "valid_time", "b.init_time", "b.streamflow_cms")


def parse_path(path: Column) -> tuple[Column, Column]:
    """Cycle time and lead encoded in a model object path."""
    day = F.regexp_extract(path, r"mdl\.(\d{8})", 1)
    hour = F.regexp_extract(path, r"\.t(\d{2})z\.", 1)
    lead = F.regexp_extract(path, r"\.f(\d{3})", 1)
    init = F.when((day != "") & (hour != ""),
                  F.try_to_timestamp(F.concat(day, hour), F.lit("yyyyMMddHH")))
    analysis = path.contains("analysis_assim") & path.contains("tm00")
    lead_i = F.when(analysis, F.lit(0)).when(lead != "", lead.cast("int"))
    return init, lead_i.cast("int")


def parse_forecast_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle time and lead recovered from each model row's path, checked against the row."""
    m = Tables(spark, data_dir).model_flow
    init, lead = parse_path(F.col("source_path"))
    ok = F.coalesce((init == F.col("init_time")) & (lead == F.col("lead_time_hours")), F.lit(False))
    return m.select("feature_id", "source_path", init.alias("path_init_time"), lead.alias("path_lead"),
                    ok.alias("consistent"))


def missing_model_hours(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Expected hourly analysis times with no lead-0 row, per reach, over
    [start, end] floored to the hour (defaults: the archive's analysis span)."""
    m = Tables(spark, data_dir).model_flow
    analysis = m.filter(F.col("lead_time_hours") == 0)
    if start is None:
        start = _default_time(analysis, "valid_time", "min")
    if end is None:
        end = _default_time(analysis, "valid_time", "max")
    reaches = m.select("feature_id").distinct().select(
        "feature_id", floor_time(F.lit(start), 3600).alias("h0"), floor_time(F.lit(end), 3600).alias("h1"))
    grid = time_grid(reaches, ["feature_id"], "h0", "h1", 3600, "hour")
    have = analysis.select("feature_id", F.col("valid_time").alias("hour")).distinct()
    return grid.join(have, ["feature_id", "hour"], "left_anti")


# --- stage forecast -------------------------------------------------------------------------

def model_stage_forecast(spark: SparkSession, data_dir: str, as_of=None, history_days: int = 7,
                         leads: int = FORECAST_LEADS) -> DataFrame:
    """Hourly flow per reach from a week of analysis plus its latest complete
    cycle (the forecast wins a shared hour), rated to stage on the site's
    newest exsa curve."""
    t = Tables(spark, data_dir)
    m = t.model_flow
    if as_of is None:
        as_of = _default_time(m.filter(F.col("data_type") == "short_range"), "init_time")
    cyc = _latest_complete(m, as_of, 3, leads).withColumnRenamed("init_time", "cycle")
    mm = m.join(cyc, "feature_id")
    hist = mm.filter((F.col("lead_time_hours") == 0) & (F.col("valid_time") <= F.col("cycle"))
                     & (F.col("valid_time") > F.col("cycle") - F.make_dt_interval(F.lit(history_days))))
    fc = mm.filter((F.col("init_time") == F.col("cycle")) & F.col("lead_time_hours").between(1, leads))
    rows = (hist.select("feature_id", "valid_time", "init_time", "lead_time_hours", "streamflow_cms",
                        F.lit(0).alias("_pri"), F.lit("analysis").alias("source"))
            .unionByName(fc.select("feature_id", "valid_time", "init_time", "lead_time_hours",
                                   "streamflow_cms", F.lit(1).alias("_pri"), F.lit("forecast").alias("source"))))
    best = rows.groupBy("feature_id", "valid_time").agg(
        F.max_by(F.struct("source", "lead_time_hours", "streamflow_cms"),
                 F.struct("_pri", "init_time")).alias("b"))
    s = best.select("feature_id", "valid_time", "b.source", "b.lead_time_hours",
                    (F.col("b.streamflow_cms") * CFS_PER_CMS).alias("flow_cfs"))
    s = s.join(reach_sites(t.gauge_sites), "feature_id", "left")
    rated = rate_flows(s.filter(F.col("site_id").isNotNull()).select("site_id", "flow_cfs"),
                       latest_curves(t.rating_files))
    s = s.join(rated.select("site_id", "flow_cfs", "stage"), ["site_id", "flow_cfs"], "left")
    return s.select("feature_id", "valid_time", "source", "lead_time_hours", "flow_cfs",
                    F.col("stage").alias("stage_ft"))


def write_model_stage_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hourly stage table clustered by reach and return the written table."""
    table = model_stage_forecast(spark, data_dir).repartition("feature_id").sortWithinPartitions("feature_id", "valid_time")
    return publish(table, product_folder(spark, out_dir), "model_stage_forecast")


# --- verification ---------------------------------------------------------------------------

def model_observed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and lead-0 model flow per site and hour (full outer join), the
    error and each site's count of matched hours."""
    t = Tables(spark, data_dir)
    j = observed_hourly(t.readings).join(analysis_hourly(t.model_flow, t.gauge_sites),
                                         ["site_id", "hour"], "full")
    both = F.col("observed_cfs").isNotNull() & F.col("model_cfs").isNotNull()
    matched = j.groupBy("site_id").agg(F.count_if(both).alias("matched_hours"))
    return j.join(matched, "site_id").select(
        "site_id", "hour", "observed_cfs", "model_cfs",
        (F.col("model_cfs") - F.col("observed_cfs")).alias("error_cfs"), "matched_hours")


def _pearson(x: str, y: str) -> Column:
    den = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(den > 0, F.covar_pop(x, y) / den)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, bias, MAE, RMSE, correlation, NSE and WAPE of model flow against
    observed hourly flow per site and lead."""
    p = forecast_pairs(spark, data_dir).withColumn("e", F.col("model_cfs") - F.col("observed_cfs"))
    sst = F.var_pop("observed_cfs") * F.count("*")
    return p.groupBy("site_id", "lead_time_hours").agg(
        F.count("*").alias("pairs"), F.avg("e").alias("bias"), F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        _pearson("model_cfs", "observed_cfs").alias("pearson_r"),
        F.when(sst > 0, 1 - F.sum(F.col("e") * F.col("e")) / sst).alias("nse"),
        (100 * F.sum(F.abs("e")) / (F.sum(F.abs("observed_cfs")) + F.lit(DOUBLE_EPS))).alias("wape"))


def skill_vs_persistence(spark: SparkSession, data_dir: str, leads: int = FORECAST_LEADS) -> DataFrame:
    """Model against persistence of the observed hour at issue time, per lead."""
    p = forecast_pairs(spark, data_dir).filter(F.col("lead_time_hours").between(1, leads))
    t = Tables(spark, data_dir)
    issue = observed_hourly(t.readings).select("site_id", F.col("hour").alias("init_time"),
                                               F.col("observed_cfs").alias("persist_cfs"))
    p = p.join(issue, ["site_id", "init_time"])
    em = F.col("model_cfs") - F.col("observed_cfs")
    ep = F.col("persist_cfs") - F.col("observed_cfs")
    sst = F.var_pop("observed_cfs") * F.count("*")
    return p.groupBy("lead_time_hours").agg(
        F.count("*").alias("pairs"), F.avg(F.abs(em)).alias("model_mae"),
        F.sqrt(F.avg(em * em)).alias("model_rmse"),
        F.when(sst > 0, 1 - F.sum(em * em) / sst).alias("model_nse"),
        F.avg(F.abs(ep)).alias("persistence_mae"), F.sqrt(F.avg(ep * ep)).alias("persistence_rmse"),
        F.when(sst > 0, 1 - F.sum(ep * ep) / sst).alias("persistence_nse"))


def kge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kling-Gupta efficiency of lead-0 model flow against observed flow per site."""
    p = matched_pairs(spark, data_dir)
    a = p.groupBy("site_id").agg(
        F.count("*").alias("pairs"), _pearson("model_cfs", "observed_cfs").alias("r"),
        F.when(F.stddev_pop("observed_cfs") > 0,
               F.stddev_pop("model_cfs") / F.stddev_pop("observed_cfs")).alias("alpha"),
        F.when(F.avg("observed_cfs") != 0, F.avg("model_cfs") / F.avg("observed_cfs")).alias("beta"))
    score = 1 - F.sqrt((F.col("r") - 1) ** 2 + (F.col("alpha") - 1) ** 2 + (F.col("beta") - 1) ** 2)
    return a.filter(F.col("pairs") >= 2).select("site_id", "pairs", "r", "alpha", "beta", score.alias("kge"))


def rolling_nse(spark: SparkSession, data_dir: str, n: int = 365) -> DataFrame:
    """NSE over sliding windows of ``n`` matched hours per site, labelled at the
    window's middle; the last full window is left out.

    Matched hours hold one row per site and hour, so each site's window
    partition is bounded by the hours in its record.
    """
    p = matched_pairs(spark, data_dir)
    w = Window.partitionBy("site_id").orderBy("hour")
    fr = w.rowsBetween(0, n - 1)
    e2 = (F.col("model_cfs") - F.col("observed_cfs")) ** 2
    s = p.select("site_id", "hour", F.row_number().over(w).alias("pos"),
                 F.count("*").over(Window.partitionBy("site_id")).alias("cnt"),
                 F.lead("hour", n // 2).over(w).alias("label"),
                 F.sum(e2).over(fr).alias("sse"),
                 (F.var_pop("observed_cfs").over(fr) * n).alias("sst"))
    s = s.filter(F.col("pos") <= F.col("cnt") - n)
    return s.select("site_id", "label", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("nse"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

_OBS = f"""{KEPT_READINGS.strip()},
obs AS (
  SELECT site_id, date_trunc('hour', datetime) AS hour, avg(value) AS observed_cfs
  FROM kept_clean WHERE parameter_code = '00060' AND NOT missing GROUP BY ALL
),
rs AS (SELECT site_id, reach_id AS feature_id FROM gauge_sites WHERE reach_id IS NOT NULL),
mod AS (
  SELECT rs.site_id, m.valid_time AS hour, avg(m.streamflow_cms) * 35.3146667215 AS model_cfs
  FROM model_flow m JOIN rs ON m.feature_id = rs.feature_id
  WHERE m.lead_time_hours = 0 GROUP BY ALL
)"""

MODEL_OBSERVED_COMPARISON_SQL = f"""WITH {_OBS},
j AS (
  SELECT coalesce(o.site_id, m.site_id) AS site_id, coalesce(o.hour, m.hour) AS hour,
         o.observed_cfs, m.model_cfs
  FROM obs o FULL OUTER JOIN mod m ON o.site_id = m.site_id AND o.hour = m.hour
)
SELECT site_id, hour, observed_cfs, model_cfs, model_cfs - observed_cfs AS error_cfs,
       count(*) FILTER (WHERE observed_cfs IS NOT NULL AND model_cfs IS NOT NULL)
         OVER (PARTITION BY site_id) AS matched_hours
FROM j"""

FORECAST_ERROR_BY_LEAD_SQL = f"""WITH {_OBS},
p AS (
  SELECT rs.site_id, d.lead_time_hours, d.streamflow_cms * 35.3146667215 AS m, o.observed_cfs AS o
  FROM (SELECT DISTINCT * FROM model_flow) d JOIN rs ON d.feature_id = rs.feature_id
  JOIN obs o ON o.site_id = rs.site_id AND o.hour = d.valid_time
  WHERE d.streamflow_cms IS NOT NULL
)
SELECT site_id, lead_time_hours, count(*) AS pairs, avg(m - o) AS bias, avg(abs(m - o)) AS mae,
       sqrt(avg((m - o) * (m - o))) AS rmse,
       CASE WHEN var_pop(m) > 0 AND var_pop(o) > 0 THEN covar_pop(m, o) / sqrt(var_pop(m) * var_pop(o)) END
         AS pearson_r,
       CASE WHEN var_pop(o) > 0 THEN 1 - sum((m - o) * (m - o)) / (var_pop(o) * count(*)) END AS nse,
       100 * sum(abs(m - o)) / (sum(abs(o)) + 2.220446049250313e-16) AS wape
FROM p GROUP BY site_id, lead_time_hours"""

KGE_SQL = f"""WITH {_OBS},
p AS (SELECT m.site_id, m.model_cfs AS m, o.observed_cfs AS o FROM mod m JOIN obs o USING (site_id, hour)
      WHERE m.model_cfs IS NOT NULL),
a AS (
  SELECT site_id, count(*) AS pairs,
         CASE WHEN var_pop(m) > 0 AND var_pop(o) > 0 THEN covar_pop(m, o) / sqrt(var_pop(m) * var_pop(o)) END AS r,
         CASE WHEN stddev_pop(o) > 0 THEN stddev_pop(m) / stddev_pop(o) END AS alpha,
         CASE WHEN avg(o) <> 0 THEN avg(m) / avg(o) END AS beta
  FROM p GROUP BY site_id
)
SELECT site_id, pairs, r, alpha, beta, 1 - sqrt((r - 1) ^ 2 + (alpha - 1) ^ 2 + (beta - 1) ^ 2) AS kge
FROM a WHERE pairs >= 2"""

STITCH_FORECAST_ISSUES_SQL = """
WITH m AS (SELECT DISTINCT * FROM model_flow WHERE data_type = 'short_range'),
l AS (SELECT feature_id, max(init_time) AS last FROM m GROUP BY feature_id),
k AS (
  SELECT m.* FROM m JOIN l USING (feature_id)
  WHERE (m.init_time = l.last AND m.lead_time_hours BETWEEN 1 AND 18)
     OR (m.init_time < l.last AND m.lead_time_hours = 1)
)
SELECT feature_id, valid_time, arg_max(init_time, init_time) AS init_time,
       arg_max(lead_time_hours, init_time) AS lead_time_hours,
       arg_max_null(streamflow_cms, init_time) AS streamflow_cms
FROM k GROUP BY feature_id, valid_time"""

FIXED_LEAD_SERIES_SQL = """
SELECT feature_id, valid_time, max(init_time) AS init_time, arg_max_null(streamflow_cms, init_time) AS streamflow_cms
FROM (SELECT DISTINCT * FROM model_flow WHERE lead_time_hours = 1) GROUP BY feature_id, valid_time"""

PARSE_FORECAST_PATH_SQL = r"""
WITH p AS (
  SELECT feature_id, source_path, init_time, lead_time_hours,
         regexp_extract(source_path, 'mdl\.(\d{8})', 1) AS d, regexp_extract(source_path, '\.t(\d{2})z\.', 1) AS h,
         regexp_extract(source_path, '\.f(\d{3})', 1) AS f
  FROM model_flow
),
q AS (
  SELECT *, CASE WHEN d <> '' AND h <> '' THEN try_strptime(d || h, '%Y%m%d%H') END AS pit,
         CAST(CASE WHEN contains(source_path, 'analysis_assim') AND contains(source_path, 'tm00') THEN 0
                   WHEN f <> '' THEN CAST(f AS INTEGER) END AS INTEGER) AS path_lead
  FROM p
)
SELECT feature_id, source_path, CAST(pit AS TIMESTAMPTZ) AS path_init_time, path_lead,
       coalesce(CAST(pit AS TIMESTAMPTZ) = init_time AND path_lead = lead_time_hours, false) AS consistent
FROM q"""


# --- dataset choice -------------------------------------------------------------------------

def model_catalog(model: DataFrame) -> DataFrame:
    """Catalogued datasets of the model archive: one per product (data_type)
    and calendar year of valid time, plus one per product for the whole
    archive, each with its valid-time span and row count.

    The catalog has at most (products x years + products) rows, a bound set
    by the archive span rather than by its size.
    """
    yearly = (model.groupBy("data_type", F.year("valid_time").alias("year"))
              .agg(F.min("valid_time").alias("start_time"), F.max("valid_time").alias("end_time"),
                   F.count("*").alias("rows"))
              .select(F.concat_ws("_", "data_type", F.col("year").cast("string")).alias("dataset"),
                      "start_time", "end_time", "rows"))
    whole = (model.groupBy("data_type").agg(F.min("valid_time").alias("start_time"),
                                            F.max("valid_time").alias("end_time"), F.count("*").alias("rows"))
             .select(F.concat("data_type", F.lit("_all")).alias("dataset"), "start_time", "end_time", "rows"))
    return yearly.unionByName(whole)


def covering_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each padded major-flood request window, the catalogued model dataset
    with the fewest rows whose span contains the whole window (NULL if none)."""
    from hydrospark.plans.floods import prediction_requests
    t = Tables(spark, data_dir)
    cat = model_catalog(t.model_flow)
    req = prediction_requests(spark, data_dir)
    # The catalog's size is bounded by products and years (see model_catalog), so it broadcasts.
    j = req.join(F.broadcast(cat), (F.col("start_time") <= F.col("request_start"))
                 & (F.col("end_time") >= F.col("request_end")), "left")
    best = j.groupBy("site_id", "event_start", "event_end", "request_start", "request_end").agg(
        F.min_by(F.struct("dataset", "start_time", "end_time", "rows"),
                 F.struct("rows", "dataset")).alias("b"))
    return best.select("site_id", "event_start", "request_start", "request_end", "b.dataset",
                       F.col("b.start_time").alias("dataset_start"), F.col("b.end_time").alias("dataset_end"),
                       F.col("b.rows").alias("dataset_rows"))

LATEST_COMPLETE_CYCLE_SQL = """
WITH m AS (SELECT DISTINCT * FROM model_flow WHERE data_type = 'short_range'),
a AS (SELECT max(init_time) AS as_of FROM m),
c AS (SELECT feature_id, init_time FROM m WHERE lead_time_hours BETWEEN 1 AND 18 GROUP BY 1, 2
      HAVING count(DISTINCT lead_time_hours) = 18)
SELECT feature_id, max(init_time) AS init_time, CAST(18 AS INTEGER) AS leads
FROM c, a WHERE init_time <= as_of AND init_time >= as_of - INTERVAL 3 DAY GROUP BY 1"""

MISSING_MODEL_HOURS_SQL = """
WITH a AS (SELECT feature_id, valid_time FROM model_flow WHERE lead_time_hours = 0),
r AS (SELECT date_trunc('hour', min(valid_time)) AS h0, date_trunc('hour', max(valid_time)) AS h1 FROM a),
f AS (SELECT DISTINCT feature_id FROM model_flow),
g AS (SELECT f.feature_id, unnest(generate_series(r.h0, r.h1, INTERVAL 1 HOUR)) AS hour FROM f, r)
SELECT g.feature_id, g.hour FROM g
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.feature_id = g.feature_id AND a.valid_time = g.hour)"""

SKILL_VS_PERSISTENCE_SQL = f"""WITH {_OBS},
p AS (
  SELECT d.lead_time_hours, d.streamflow_cms * 35.3146667215 AS m, o.observed_cfs AS o, ps.observed_cfs AS ps
  FROM (SELECT DISTINCT * FROM model_flow) d JOIN rs ON d.feature_id = rs.feature_id
  JOIN obs o ON o.site_id = rs.site_id AND o.hour = d.valid_time
  JOIN obs ps ON ps.site_id = rs.site_id AND ps.hour = d.init_time
  WHERE d.streamflow_cms IS NOT NULL AND d.lead_time_hours BETWEEN 1 AND 18
)
SELECT lead_time_hours, count(*) AS pairs, avg(abs(m - o)) AS model_mae, sqrt(avg((m - o) * (m - o))) AS model_rmse,
       CASE WHEN var_pop(o) > 0 THEN 1 - sum((m - o) * (m - o)) / (var_pop(o) * count(*)) END AS model_nse,
       avg(abs(ps - o)) AS persistence_mae, sqrt(avg((ps - o) * (ps - o))) AS persistence_rmse,
       CASE WHEN var_pop(o) > 0 THEN 1 - sum((ps - o) * (ps - o)) / (var_pop(o) * count(*)) END AS persistence_nse
FROM p GROUP BY 1"""

ROLLING_NSE_SQL = f"""WITH {_OBS},
p AS (
  SELECT m.site_id, m.hour, m.model_cfs AS m, o.observed_cfs AS o,
         row_number() OVER (PARTITION BY m.site_id ORDER BY m.hour) AS pos, count(*) OVER (PARTITION BY m.site_id) AS cnt
  FROM mod m JOIN obs o USING (site_id, hour) WHERE m.model_cfs IS NOT NULL
),
w AS (
  SELECT a.site_id, a.pos, sum((b.m - b.o) * (b.m - b.o)) AS sse, var_pop(b.o) * 365 AS sst
  FROM p a JOIN p b ON b.site_id = a.site_id AND b.pos BETWEEN a.pos AND a.pos + 364
  WHERE a.pos <= a.cnt - 365 GROUP BY 1, 2
)
SELECT w.site_id, l.hour AS label, CASE WHEN sst > 0 THEN 1 - sse / sst END AS nse
FROM w JOIN p l ON l.site_id = w.site_id AND l.pos = w.pos + 182"""
