"""How good the model's forecasts are at a gauge, and one flow record from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.functions.columns import CFS_PER_CMS, DISCHARGE, STAGE, floor_time
from hydrospark.operators.flood import threshold_table
from hydrospark.operators.observations import hourly_mean
from hydrospark.plans.common_sql import KEPT_READINGS, LEVELS
from hydrospark.plans.model import _pearson, reach_sites
from hydrospark.plans.ratings import APPLY_RATING_SQL, rated_model_flow
from hydrospark.sources.tables import Tables


def stage_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model's stage against hourly mean stage per site, product and season, and over all seasons.

    Seasons are counted from 1, December to February; the row of all seasons has none. Model flow becomes stage by the
    site's newest curve; flow off the curve isn't judged.
    """
    observed = hourly_mean(Tables(spark, data_dir).readings, STAGE).toDF("site_id", "valid_time", "observed_ft")
    pairs = rated_model_flow(spark, data_dir).where("stage is not null").join(observed, ["site_id", "valid_time"])
    pairs = pairs.withColumn("error", F.col("stage") - F.col("observed_ft"))
    pairs = pairs.withColumn("season", (F.expr("month(valid_time) % 12 div 3") + 1).cast("int"))
    groups = pairs.groupingSets([["site_id", "data_type", "season"], ["site_id", "data_type"]], "site_id", "data_type", "season")
    return groups.agg(F.count("*").alias("pairs"), F.avg("error").alias("bias_ft"), F.avg(F.abs("error")).alias("mae_ft"),
                      F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse_ft"), _pearson("stage", "observed_ft").alias("correlation"))


def flood_warning_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, misses and false alarms of forecast stage per flood level and lead, over all sites with that level.

    Flow beyond a curve takes the stage at its end, so that extreme forecasts still count as warnings.
    """
    t = Tables(spark, data_dir)
    observed = hourly_mean(t.readings, STAGE, "max").toDF("site_id", "valid_time", "observed_ft")
    forecasts = rated_model_flow(spark, data_dir).where("lead_time_hours >= 1 and stage_clipped is not null and not isnan(flow_cfs)")
    pairs = forecasts.join(observed, ["site_id", "valid_time"]).join(threshold_table(t.gauge_sites), "site_id")
    seen, warned = F.col("observed_ft") >= F.col("threshold_ft"), F.col("stage_clipped") >= F.col("threshold_ft")
    counts = pairs.groupBy("level", "lead_time_hours").agg(
        F.count("*").alias("pairs"), F.count_if(seen & warned).alias("hits"), F.count_if(seen & ~warned).alias("misses"),
        F.count_if(~seen & warned).alias("false_alarms"))
    return counts.select("*", F.try_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
                         F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")).alias("false_alarm_ratio"))


def best_available_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly discharge record per site: observed flow, else the model's with the shortest lead and latest start."""
    t = Tables(spark, data_dir)
    observed = hourly_mean(t.readings, DISCHARGE).withColumnRenamed("value", "observed")
    model = (t.model_flow.where("streamflow_cms is not null and not isnan(streamflow_cms)")
             .groupBy("feature_id", floor_time("valid_time", 3600).alias("hour"))
             .agg(F.min_by(F.struct("streamflow_cms", "lead_time_hours"), F.struct("lead_time_hours", -F.unix_micros("init_time"))).alias("m")))
    model = model.join(reach_sites(t.gauge_sites), "feature_id").select("site_id", "hour", "m.*")
    known = F.col("observed").isNotNull()
    return observed.join(model, ["site_id", "hour"], "full").select(
        "site_id", "hour", F.coalesce("observed", F.col("streamflow_cms") * CFS_PER_CMS).alias("flow_cfs"),
        F.when(known, "observed").when(F.col("lead_time_hours") == 0, "analysis").otherwise("forecast").alias("source"),
        F.when(~known, F.col("lead_time_hours")).alias("lead_time_hours"))


# --- reference SQL ----------------------------------------------------------------------------

_RATED = f"rated AS ({APPLY_RATING_SQL})"

STAGE_VERIFICATION_SQL = f"""
WITH {KEPT_READINGS.strip()}, {_RATED},
o AS (SELECT site_id, date_trunc('hour', datetime) AS valid_time, avg(value) AS o FROM kept_clean
      WHERE parameter_code = '00065' AND NOT missing GROUP BY ALL),
p AS (
  SELECT r.site_id, m.data_type, month(m.valid_time) % 12 // 3 + 1 AS season, r.stage_ft AS s, o.o, r.stage_ft - o.o AS e
  FROM rated r JOIN (SELECT DISTINCT * FROM model_flow) m USING (feature_id, init_time, lead_time_hours)
  JOIN o ON o.site_id = r.site_id AND o.valid_time = m.valid_time WHERE NOT r.clip AND r.stage_ft IS NOT NULL
)
SELECT site_id, data_type, season, count(*) AS pairs, avg(e) AS bias_ft, avg(abs(e)) AS mae_ft, sqrt(avg(e * e)) AS rmse_ft,
       CASE WHEN var_pop(s) > 0 AND var_pop(o) > 0 THEN corr(s, o) END AS correlation
FROM p GROUP BY GROUPING SETS ((site_id, data_type, season), (site_id, data_type))"""

FLOOD_WARNING_SKILL_SQL = f"""
WITH {KEPT_READINGS.strip()}, {LEVELS.strip()}, {_RATED},
o AS (SELECT site_id, date_trunc('hour', datetime) AS valid_time, max(value) AS o FROM kept_clean
      WHERE parameter_code = '00065' AND NOT missing GROUP BY ALL),
p AS (
  SELECT lv.level, r.lead_time_hours, o.o >= lv.thr AS seen, r.stage_ft >= lv.thr AS warned
  FROM rated r JOIN (SELECT DISTINCT * FROM model_flow) m USING (feature_id, init_time, lead_time_hours)
  JOIN o ON o.site_id = r.site_id AND o.valid_time = m.valid_time JOIN lv ON lv.site_id = r.site_id
  WHERE r.clip AND r.stage_ft IS NOT NULL AND r.lead_time_hours >= 1
)
SELECT level, lead_time_hours, count(*) AS pairs, count(*) FILTER (seen AND warned) AS hits, count(*) FILTER (seen AND NOT warned) AS misses,
       count(*) FILTER (NOT seen AND warned) AS false_alarms, hits / nullif(hits + misses, 0) AS hit_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM p GROUP BY level, lead_time_hours"""

BEST_AVAILABLE_FLOW_SQL = f"""
WITH {KEPT_READINGS.strip()},
o AS (SELECT site_id, date_trunc('hour', datetime) AS hour, avg(value) AS o FROM kept_clean
      WHERE parameter_code = '00060' AND NOT missing GROUP BY ALL),
m AS (
  SELECT DISTINCT ON (g.site_id, hour) g.site_id, date_trunc('hour', valid_time) AS hour, streamflow_cms * 35.3146667215 AS f, lead_time_hours AS lead
  FROM model_flow d JOIN gauge_sites g ON g.reach_id = d.feature_id WHERE NOT isnan(streamflow_cms)
  ORDER BY g.site_id, hour, lead_time_hours, init_time DESC
)
SELECT site_id, hour, coalesce(o, f) AS flow_cfs,
       CASE WHEN o IS NOT NULL THEN 'observed' WHEN lead = 0 THEN 'analysis' ELSE 'forecast' END AS source,
       CASE WHEN o IS NULL THEN lead END AS lead_time_hours
FROM o FULL JOIN m USING (site_id, hour)"""
