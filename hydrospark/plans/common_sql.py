"""DuckDB SQL fragments shared by the reference SQL of several jobs.

Each job module states its result as a plain SQL constant built from these
fragments; the test suite runs that SQL with DuckDB over the same Parquet
tables and compares it with the Spark job.
"""

# Latest delivery per (site, time, parameter), with the missing-value rule.
KEPT_READINGS = """
kept AS (
  SELECT site_id, datetime, parameter_code,
         arg_max_null(value, arrival_id) AS raw_value,
         arg_max_null(unit, arrival_id) AS unit,
         arg_max_null(qualifiers, arrival_id) AS qualifiers,
         max(arrival_id) AS arrival_id
  FROM readings GROUP BY site_id, datetime, parameter_code
),
kept_clean AS (
  SELECT *, (raw_value IS NULL OR isnan(raw_value) OR raw_value = -999999) AS missing,
         CASE WHEN raw_value IS NULL OR isnan(raw_value) OR raw_value = -999999 THEN NULL
              ELSE raw_value END AS value
  FROM kept
)"""

# Flood thresholds unpivoted per site.
LEVELS = """
lv AS (
  SELECT site_id, 'action' AS level, action_stage_ft AS thr FROM gauge_sites WHERE action_stage_ft IS NOT NULL
  UNION ALL SELECT site_id, 'minor', minor_flood_stage_ft FROM gauge_sites WHERE minor_flood_stage_ft IS NOT NULL
  UNION ALL SELECT site_id, 'moderate', moderate_flood_stage_ft FROM gauge_sites WHERE moderate_flood_stage_ft IS NOT NULL
  UNION ALL SELECT site_id, 'major', major_flood_stage_ft FROM gauge_sites WHERE major_flood_stage_ft IS NOT NULL
)"""

# Flood events per site and level on valid stage readings.
FLOOD_EVENTS = f"""
{KEPT_READINGS.strip()},
{LEVELS.strip()},
stage AS (
  SELECT site_id, datetime, value FROM kept_clean WHERE parameter_code = '00065' AND NOT missing
),
seq AS (
  SELECT s.site_id, lv.level, lv.thr, s.datetime, s.value,
         lag(s.value) OVER w AS pv, lag(s.datetime) OVER w AS pt
  FROM stage s JOIN lv ON s.site_id = lv.site_id
  WINDOW w AS (PARTITION BY s.site_id, lv.level ORDER BY s.datetime)
),
flagged AS (
  SELECT *, value >= thr AS above,
         CASE WHEN value >= thr AND (pv IS NULL OR pv < thr OR datetime - pt > INTERVAL 30 MINUTE)
              THEN 1 ELSE 0 END AS st
  FROM seq
),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY site_id, level ORDER BY datetime
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_no
  FROM flagged
),
events AS (
  SELECT site_id, level, thr AS threshold_ft, CAST(event_no AS BIGINT) AS event_no,
         min(datetime) AS start_time, max(datetime) + INTERVAL 15 MINUTE AS end_time,
         count(*) AS readings, max(value) AS peak_ft, avg(value) AS mean_ft,
         epoch(max(datetime) + INTERVAL 15 MINUTE - min(datetime)) / 3600.0 AS duration_hours
  FROM numbered WHERE above GROUP BY site_id, level, thr, event_no
)"""


def _poly_sql(r: str, coefs) -> str:
    acc = repr(coefs[0])
    for c in coefs[1:]:
        acc = f"({acc}) * ({r}) + {c!r}"
    return acc


def inverse_normal_sql(p: str) -> str:
    """DuckDB expression of the standard normal quantile of ``p`` (Wichura's AS 241)."""
    from hydrospark.functions import columns as c
    q = f"(({p}) - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    central = f"({q} * ({_poly_sql(rc, c._AS241_A)}) / ({_poly_sql(rc, c._AS241_B)}))"
    r = f"sqrt(-ln(CASE WHEN {q} <= 0 THEN ({p}) ELSE 1 - ({p}) END))"
    near = f"(({_poly_sql(r + ' - 1.6', c._AS241_C)}) / ({_poly_sql(r + ' - 1.6', c._AS241_D)}))"
    far = f"(({_poly_sql(r + ' - 5.0', c._AS241_E)}) / ({_poly_sql(r + ' - 5.0', c._AS241_F)}))"
    tail = f"(CASE WHEN {r} <= 5.0 THEN {near} ELSE {far} END)"
    return (f"(CASE WHEN ({p}) IS NULL OR ({p}) <= 0 OR ({p}) >= 1 THEN NULL "
            f"WHEN abs({q}) <= 0.425 THEN {central} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END)")
