"""Rating jobs: parse landed rating files into knots, read their header
metadata, check curve shape and rate model flows to stage."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import CFS_PER_CMS, METRES_PER_FOOT
from hydrospark.operators.rating import latest_curves, rate_flows
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.rdb import header_metadata, rating_knots
from hydrospark.sources.rdb import rating_line_counts as _line_counts
from hydrospark.sources.tables import Tables


def rating_curve_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stage-discharge knots of every landed rating file with metric
    columns and the site's model reach."""
    t = Tables(spark, data_dir)
    k = rating_knots(t.rating_files, ("site_id", "rating_type"))
    k = k.join(t.gauge_sites.select("site_id", F.col("reach_id").alias("model_reach_id")), "site_id", "left")
    return k.select("file_id", "site_id", "rating_type", "model_reach_id",
                    F.col("stage").alias("gauge_height_ft"), F.col("discharge").alias("discharge_cfs"),
                    (F.col("discharge") / CFS_PER_CMS).alias("discharge_cms"),
                    (F.col("stage") * METRES_PER_FOOT).alias("gauge_height_m"))


def invert_rating(knots: DataFrame) -> DataFrame:
    """Discharge-to-stage table: the median stage of each file's distinct discharges."""
    keys = ["file_id", "site_id", "rating_type", "model_reach_id", "discharge_cfs"]
    x = knots.groupBy(*keys).agg(F.median("gauge_height_ft").alias("gauge_height_ft"))
    return x.withColumns({"discharge_cms": F.col("discharge_cfs") / CFS_PER_CMS,
                          "gauge_height_m": F.col("gauge_height_ft") * METRES_PER_FOOT})


def inverse_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the discharge-to-stage table of every rating file and return the written table."""
    return publish(invert_rating(rating_curve_build(spark, data_dir)), product_folder(spark, out_dir), "inverse_rating")


def rating_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: data lines, lines dropped as invalid, repeated lines and knots kept."""
    return _line_counts(Tables(spark, data_dir).rating_files)


def write_rating_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the knots (partitioned by rating type) and each file's line counts; returns the written knots."""
    folder = product_folder(spark, out_dir)
    publish(rating_line_counts(spark, data_dir), folder, "rating_line_counts")
    return publish(rating_curve_build(spark, data_dir), folder, "rating_knots", ["rating_type"])


def rating_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """``# key=value`` header entries of each rating file (last one wins)."""
    return header_metadata(Tables(spark, data_dir).rating_files)


def rating_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knot count, ranges and non-rising discharge steps per rating file.

    A file's knots are ordered by stage, then discharge; a window per file is
    bounded by the file's length.
    """
    k = rating_knots(Tables(spark, data_dir).rating_files, ("site_id",))
    w = Window.partitionBy("file_id").orderBy("stage", "discharge")
    step = F.col("discharge") - F.lag("discharge").over(w)
    k = k.withColumn("_bad", F.coalesce(step <= 0, F.lit(False)))
    a = k.groupBy("file_id", "site_id").agg(
        F.count("*").alias("points"), F.min("stage").alias("min_stage_ft"),
        F.max("stage").alias("max_stage_ft"), F.min("discharge").alias("min_discharge_cfs"),
        F.max("discharge").alias("max_discharge_cfs"), F.count_if("_bad").alias("non_increasing_steps"))
    return a.select("file_id", "site_id", "points", "min_stage_ft", "max_stage_ft", "min_discharge_cfs",
                    "max_discharge_cfs", "non_increasing_steps",
                    (F.col("non_increasing_steps") == 0).alias("monotone"))


def model_rows_with_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct model rows of reaches linked to a gauge, with flow in cfs."""
    t = Tables(spark, data_dir)
    m = t.model_flow.distinct()
    sites = t.gauge_sites.filter(F.col("reach_id").isNotNull()).select(
        "site_id", F.col("reach_id").alias("feature_id"))
    return m.join(sites, "feature_id").withColumn("flow_cfs", F.col("streamflow_cms") * CFS_PER_CMS)


def rated_model_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct model rows with site, flow (cfs) and stage from the site's newest exsa curve."""
    t = Tables(spark, data_dir)
    m = model_rows_with_site(spark, data_dir)
    curves = latest_curves(t.rating_files)
    rated = rate_flows(m.select("site_id", "flow_cfs"), curves)
    return m.join(rated, ["site_id", "flow_cfs"], "left")


def apply_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage for every distinct model row, unclipped and clipped to the curve ends."""
    r = rated_model_flow(spark, data_dir)
    x = r.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("clip"))
    stage = F.when(F.col("clip"), F.col("stage_clipped")).otherwise(F.col("stage"))
    return x.select("feature_id", "site_id", "init_time", "lead_time_hours", "clip", "flow_cfs",
                    stage.alias("stage_ft"), "range")


RATING_METADATA_SQL = r"""
WITH l AS (
  SELECT file_id, generate_subscripts(string_split(body, chr(10)), 1) AS pos,
         unnest(string_split(body, chr(10))) AS line
  FROM rating_files
),
m AS (
  SELECT file_id, pos, regexp_replace(rtrim(line, chr(13)), '^#\s*', '') AS t FROM l
  WHERE starts_with(line, '#') AND contains(line, '=')
),
kv AS (
  SELECT file_id, pos, regexp_replace(lower(trim(substr(t, 1, instr(t, '=') - 1))), '\s+', '_', 'g') AS key,
         trim(substr(t, instr(t, '=') + 1)) AS value
  FROM m
)
SELECT file_id, key, arg_max(value, pos) AS value FROM kv WHERE key <> '' GROUP BY file_id, key"""


def stage_to_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge for every deduplicated stage reading through the inverse of
    its site's newest exsa curve (knots ordered by stage, the largest
    discharge kept for a repeated stage), beside the observed discharge at the
    same time when there is one. Stages outside the curve get NULL
    ``rated_cfs`` and the end value in ``rated_clipped_cfs``."""
    from hydrospark.functions.columns import DISCHARGE, STAGE
    from hydrospark.operators.observations import valid_series
    from hydrospark.operators.rating import curve_segments, rate_by_segments

    t = Tables(spark, data_dir)
    curves = latest_curves(t.rating_files)
    inverse = curves.select("site_id", F.col("discharge").alias("stage"), F.col("stage").alias("discharge"))
    seg, ends = curve_segments(inverse)
    st = valid_series(t.readings, STAGE).withColumnRenamed("value", "stage_ft")
    rated = rate_by_segments(st, seg, ends, flow_col="stage_ft")
    q = valid_series(t.readings, DISCHARGE).withColumnRenamed("value", "observed_cfs")
    out = rated.join(q, ["site_id", "datetime"], "left")
    return out.select("site_id", "datetime", "stage_ft", F.col("stage").alias("rated_cfs"),
                      F.col("stage_clipped").alias("rated_clipped_cfs"), "observed_cfs")

# Knots of every rating file: lines without comments and blanks, the name row
# read for the INDEP and DEP positions, the type row skipped.
_KNOTS_SQL = r"""
l AS (
  SELECT file_id, site_id, rating_type,
         list_filter(list_transform(string_split(body, chr(10)), lambda x: rtrim(x, chr(13))),
                     lambda x: NOT starts_with(x, '#') AND trim(x) <> '') AS lines
  FROM rating_files
),
h AS (
  SELECT *, list_transform(string_split(lines[1], chr(9)), lambda x: trim(x)) AS names FROM l
),
d AS (
  SELECT file_id, site_id, rating_type, list_position(names, 'INDEP') AS i_s, list_position(names, 'DEP') AS i_q,
         unnest(lines[3:]) AS line
  FROM h
),
p AS (
  SELECT file_id, site_id, rating_type,
         TRY_CAST(trim(string_split(line, chr(9))[i_s]) AS DOUBLE) AS st,
         TRY_CAST(trim(string_split(line, chr(9))[i_q]) AS DOUBLE) AS q
  FROM d
),
k AS (
  SELECT DISTINCT file_id, site_id, rating_type, st AS stage, q AS discharge FROM p
  WHERE st IS NOT NULL AND q IS NOT NULL AND NOT isnan(st) AND NOT isnan(q) AND st >= 0 AND q >= 0
)"""

RATING_CURVE_BUILD_SQL = f"""WITH {_KNOTS_SQL.strip()}
SELECT k.file_id, k.site_id, k.rating_type, g.reach_id AS model_reach_id, k.stage AS gauge_height_ft,
       k.discharge AS discharge_cfs, k.discharge / 35.3146667215 AS discharge_cms, k.stage * 0.3048 AS gauge_height_m
FROM k LEFT JOIN gauge_sites g ON g.site_id = k.site_id"""

INVERSE_RATING_SQL = f"""WITH {_KNOTS_SQL.strip()}
SELECT k.file_id, k.site_id, k.rating_type, g.reach_id AS model_reach_id, k.discharge AS discharge_cfs,
       median(k.stage) AS gauge_height_ft, k.discharge / 35.3146667215 AS discharge_cms,
       median(k.stage) * 0.3048 AS gauge_height_m
FROM k LEFT JOIN gauge_sites g ON g.site_id = k.site_id GROUP BY 1, 2, 3, 4, 5"""

RATING_QUALITY_SQL = f"""WITH {_KNOTS_SQL.strip()},
s AS (SELECT *, discharge - lag(discharge) OVER (PARTITION BY file_id ORDER BY stage, discharge) AS step FROM k)
SELECT file_id, site_id, count(*) AS points, min(stage) AS min_stage_ft, max(stage) AS max_stage_ft,
       min(discharge) AS min_discharge_cfs, max(discharge) AS max_discharge_cfs,
       count(*) FILTER (WHERE step <= 0) AS non_increasing_steps, count(*) FILTER (WHERE step <= 0) = 0 AS monotone
FROM s GROUP BY 1, 2"""

APPLY_RATING_SQL = f"""WITH {_KNOTS_SQL.strip()},
best AS (
  SELECT site_id, arg_max(file_id, (retrieved_at, file_id)) AS file_id FROM rating_files
  WHERE rating_type = 'exsa' GROUP BY 1
),
kn AS (
  SELECT k.site_id, k.discharge AS q, max(k.stage) AS stage FROM k JOIN best USING (site_id, file_id) GROUP BY 1, 2
),
ends AS (
  SELECT site_id, min(q) AS q_min, max(q) AS q_max, arg_min(stage, q) AS s_min, arg_max(stage, q) AS s_max
  FROM kn GROUP BY 1 HAVING count(*) >= 2
),
m AS (
  SELECT DISTINCT d.*, g.site_id, d.streamflow_cms * 35.3146667215 AS flow_cfs
  FROM model_flow d JOIN gauge_sites g ON g.reach_id = d.feature_id
),
r AS (
  SELECT m.feature_id, m.site_id, m.init_time, m.lead_time_hours, m.flow_cfs, e.q_min, e.q_max, e.s_min, e.s_max,
         (SELECT arg_max(struct_pack(q := kn.q, s := kn.stage), kn.q) FROM kn
          WHERE kn.site_id = m.site_id AND kn.q <= m.flow_cfs AND e.q_min IS NOT NULL) AS lo,
         (SELECT arg_min(struct_pack(q := kn.q, s := kn.stage), kn.q) FROM kn
          WHERE kn.site_id = m.site_id AND kn.q >= m.flow_cfs AND e.q_min IS NOT NULL) AS hi
  FROM m LEFT JOIN ends e USING (site_id)
),
v AS (
  SELECT *, CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN
              CASE WHEN hi.q = lo.q THEN lo.s ELSE lo.s + (hi.s - lo.s) * (flow_cfs - lo.q) / (hi.q - lo.q) END
            END AS stage,
         CASE WHEN q_min IS NULL THEN NULL WHEN flow_cfs < q_min THEN 'below' WHEN flow_cfs > q_max THEN 'above'
              WHEN flow_cfs IS NOT NULL THEN 'within' END AS range
  FROM r
)
SELECT feature_id, site_id, init_time, lead_time_hours, false AS clip, flow_cfs, stage AS stage_ft, range FROM v
UNION ALL
SELECT feature_id, site_id, init_time, lead_time_hours, true, flow_cfs,
       CASE WHEN flow_cfs < q_min THEN s_min WHEN flow_cfs > q_max THEN s_max ELSE stage END, range
FROM v"""

STAGE_TO_DISCHARGE_SQL = f"""WITH {_KNOTS_SQL.strip()},
best AS (
  SELECT site_id, arg_max(file_id, (retrieved_at, file_id)) AS file_id FROM rating_files
  WHERE rating_type = 'exsa' GROUP BY 1
),
kn AS (
  SELECT k.site_id, k.stage AS x, max(k.discharge) AS y FROM k JOIN best USING (site_id, file_id) GROUP BY 1, 2
),
ends AS (
  SELECT site_id, min(x) AS x_min, max(x) AS x_max, arg_min(y, x) AS y_min, arg_max(y, x) AS y_max
  FROM kn GROUP BY 1 HAVING count(*) >= 2
),
kept AS (
  SELECT site_id, datetime, parameter_code, arg_max_null(value, arrival_id) AS v FROM readings
  WHERE parameter_code IN ('00060', '00065') GROUP BY 1, 2, 3
),
val AS (SELECT * FROM kept WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -999999),
st AS (SELECT site_id, datetime, v AS stage_ft FROM val WHERE parameter_code = '00065'),
q AS (SELECT site_id, datetime, v AS observed_cfs FROM val WHERE parameter_code = '00060'),
r AS (
  SELECT st.*, e.*, least(greatest(st.stage_ft, e.x_min), e.x_max) AS xc FROM st JOIN ends e USING (site_id)
),
b AS (
  SELECT r.*,
         (SELECT arg_max(struct_pack(x := kn.x, y := kn.y), kn.x) FROM kn WHERE kn.site_id = r.site_id AND kn.x <= r.xc) AS lo,
         (SELECT arg_min(struct_pack(x := kn.x, y := kn.y), kn.x) FROM kn WHERE kn.site_id = r.site_id AND kn.x >= r.xc) AS hi
  FROM r
),
v AS (
  SELECT site_id, datetime, stage_ft, x_min, x_max,
         CASE WHEN hi.x = lo.x THEN lo.y ELSE lo.y + (hi.y - lo.y) * (xc - lo.x) / (hi.x - lo.x) END AS yc
  FROM b
)
SELECT v.site_id, v.datetime, v.stage_ft, CASE WHEN stage_ft BETWEEN x_min AND x_max THEN yc END AS rated_cfs,
       yc AS rated_clipped_cfs, q.observed_cfs
FROM v LEFT JOIN q USING (site_id, datetime)"""
