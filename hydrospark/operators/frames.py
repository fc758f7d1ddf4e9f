"""General DataFrame operators the jobs are built from: typed scans and
writers, selection, column conforming and coercion, deduplication, reshaping,
joins (reconcile, attach, subset, anti, aligned, covariate, as-of), unions
and overlays, unit conversion, scaling, encoding and splits.

Every operator is a composition of DataFrame operations on explicit key,
time and value columns, so Catalyst prunes and pushes down through it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import col_, is_truthy, nan_to_null

# --- scans and writers -------------------------------------------------------------------------


def read_observations(spark: SparkSession, path: str, schema: str, sep: str = ",",
                      required: Sequence[str] = ()) -> DataFrame:
    """Delimited files with a header, read with a declared schema (ids stay
    strings); raises when a required column is absent from the header."""
    header = spark.read.option("header", "true").option("sep", sep).csv(path).columns
    missing = [c for c in required if c not in header]
    if missing:
        raise ValueError(f"missing required columns {missing}")
    return spark.read.option("header", "true").option("sep", sep).schema(schema).csv(path)


def read_attribute_tables(spark: SparkSession, paths: Sequence[str], key: str = "gauge_id",
                          sep: str = ";") -> DataFrame:
    """``;``-delimited attribute tables full-joined on the id (kept as a
    string); rows whose attributes are all NULL are dropped."""
    out = None
    for p in paths:
        # The id is never inferred: as a number it would lose its leading zeros.
        reader = spark.read.option("header", "true").option("sep", sep)
        schema = ", ".join(f"`{c}` {'string' if c == key else kind}"
                           for c, kind in reader.option("inferSchema", "true").csv(p).dtypes)
        t = spark.read.option("header", "true").option("sep", sep).schema(schema).csv(p)
        out = t if out is None else out.join(t, key, "full")
    attrs = [c for c in out.columns if c != key]
    if not attrs:
        return out
    present = F.lit(False)
    for c in attrs:
        present = present | F.col(c).isNotNull()
    return out.filter(present)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write a product table; CSV gets a header. Partition columns become folders."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", "true")
    w.format(fmt).save(path)


SITE_GEOJSON_SCHEMA = ("features array<struct<geometry: struct<coordinates: array<double>>, properties: "
                       "struct<monitoringLocationNumber: string, monitoringLocationName: string, "
                       "siteTypeCode: string, stateCode: string, hydrologicUnitCode: string, "
                       "drainageArea: double, altitude: double, timeZoneAbbreviation: string, "
                       "agencyCode: string, countyCode: string, districtCode: string, "
                       "contributingDrainageArea: double, horizontalDatum: string, verticalDatum: string>>>")


def flatten_site_geojson(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """Site features of GeoJSON payloads to station rows; coordinates are (lon, lat)."""
    doc = F.from_json(F.col(column), SITE_GEOJSON_SCHEMA)
    f = payloads.select(F.explode(doc["features"]).alias("f"))
    p = "f.properties."
    return f.select(F.col(p + "monitoringLocationNumber").alias("site_id"),
                    F.col(p + "monitoringLocationName").alias("site_name"),
                    F.col(p + "siteTypeCode").alias("site_type"), F.col(p + "stateCode").alias("state"),
                    F.col(p + "hydrologicUnitCode").alias("huc"),
                    F.col("f.geometry.coordinates")[1].alias("latitude"),
                    F.col("f.geometry.coordinates")[0].alias("longitude"),
                    F.col(p + "altitude").alias("altitude_ft"), F.col(p + "drainageArea").alias("drainage_area_sqmi"),
                    F.col(p + "contributingDrainageArea").alias("contributing_area_sqmi"),
                    F.col(p + "timeZoneAbbreviation").alias("time_zone"), F.col(p + "agencyCode").alias("agency"),
                    F.col(p + "countyCode").alias("county"), F.col(p + "districtCode").alias("district"))


def select_rating_asset(items: DataFrame, prefer: Sequence[str] = ("exsa", "base")) -> DataFrame:
    """Per site, the asset of the most preferred rating type (then first listed)
    from catalogue rows (site_id, position, rating_type, url); items lacking a
    type or URL are dropped."""
    pri = F.array_position(F.array(*[F.lit(p) for p in prefer]), F.col("rating_type"))
    ok = items.filter(F.col("rating_type").isNotNull() & F.col("url").isNotNull() & (pri > 0))
    best = ok.groupBy("site_id").agg(F.min_by(F.struct("rating_type", "url"), F.struct(pri, F.col("position")))
                                     .alias("b"))
    return best.select("site_id", "b.rating_type", "b.url")


def extract_reaches(model: DataFrame, reaches: DataFrame, start: str, end: str) -> DataFrame:
    """Model rows of the given reaches in [start, end] floored to hours; a
    date-only end means 23:00 of that day. The reach list is a semi-join
    (Catalyst broadcasts it when small) and the time range prunes the scan."""
    lo = F.date_trunc("hour", F.lit(start).cast("timestamp"))
    hi = (F.lit(end).cast("date").cast("timestamp") + F.expr("INTERVAL 23 HOURS")) if len(end) == 10 else \
        F.date_trunc("hour", F.lit(end).cast("timestamp"))
    return model.filter(F.col("valid_time").between(lo, hi)).join(reaches.select("feature_id"), "feature_id",
                                                                  "left_semi")


# --- selection and conforming ------------------------------------------------------------------


def select_stations(sites: DataFrame, include: str | None = "include", status: str | None = "gauge_status",
                    categories: Sequence[str] | None = None, ids: Sequence[str] | None = None) -> DataFrame:
    """Rows with a truthy include flag, an 'active' status (trimmed, any case),
    an allowed category and, when given, one of ``ids``."""
    out = sites
    if include and include in sites.columns:
        out = out.filter(is_truthy(include))
    if status and status in sites.columns:
        out = out.filter(F.lower(F.trim(status)) == "active")
    if categories is not None:
        out = out.filter(F.col("category").isin(*categories))
    if ids is not None:
        out = out.filter(F.col("site_id").isin(*ids))
    return out


def select_series(df: DataFrame, parameter: str, start: str | None = None, end: str | None = None,
                  ts: str = "datetime", rename: str | None = None) -> DataFrame:
    """One parameter's rows in the inclusive time range, value optionally renamed."""
    out = df.filter(F.col("parameter_code") == parameter)
    if start:
        out = out.filter(F.col(ts) >= F.lit(start).cast("timestamp"))
    if end:
        out = out.filter(F.col(ts) <= F.lit(end).cast("timestamp"))
    return out.withColumnRenamed("value", rename) if rename else out


def conform_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename columns to canonical names: an exact (case-insensitive) alias
    first, then the first column containing an alias; unmatched names are skipped."""
    lower = {c.lower(): c for c in df.columns}
    mapping = {}
    for canon, names in aliases.items():
        hit = next((lower[n.lower()] for n in names if n.lower() in lower), None)
        if hit is None:
            hit = next((c for n in names for c in df.columns if n.lower() in c.lower() and c not in mapping), None)
        if hit is not None:
            mapping[hit] = canon
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def coerce_numeric(df: DataFrame, cols: Sequence[str], tokens: Mapping[str, float] | None = None) -> DataFrame:
    """Text columns to doubles: listed tokens map to values (trace rain 'T' to
    0.005 by default), other non-numbers become NULL."""
    tokens = {"T": 0.005} if tokens is None else tokens
    out = []
    for c in cols:
        s = F.trim(F.col(c))
        e = s.try_cast("double")
        for k, v in tokens.items():
            e = F.when(s == k, F.lit(v)).otherwise(e)
        out.append(e.alias(c))
    return df.select(*[x for x in df.columns if x not in cols], *out)


def coalesce_sensors(df: DataFrame, priority: Sequence[str], out: str = "value",
                     flags: Sequence[str] | None = None) -> DataFrame:
    """First non-null among redundant sensor columns; their flag columns are coalesced separately."""
    d = df.withColumn(out, F.coalesce(*[nan_to_null(c) for c in priority]))
    if flags:
        d = d.withColumn(out + "_flag", F.coalesce(*[F.col(f) for f in flags]))
    return d


def clean_range(df: DataFrame, cols: Sequence[str], lo: float = 0.0, mode: str = "drop",
                required: Sequence[str] = ()) -> DataFrame:
    """Drop rows with NULL required columns, then handle values below ``lo``:
    'drop' the row, 'clamp' to ``lo``, 'null' the value or 'flag' it in ``<col>_below``."""
    d = df.dropna(subset=list(required)) if required else df
    for c in cols:
        below = F.col(c) < lo
        if mode == "drop":
            d = d.filter(~F.coalesce(below, F.lit(False)))
        elif mode == "clamp":
            d = d.withColumn(c, F.when(below, F.lit(lo)).otherwise(F.col(c)))
        elif mode == "null":
            d = d.withColumn(c, F.when(below, F.lit(None).cast("double")).otherwise(F.col(c)))
        else:
            d = d.withColumn(c + "_below", F.coalesce(below, F.lit(False)))
    return d


def dedupe_observations(df: DataFrame, keys: Sequence[str], value: str = "value", keep: str = "last",
                        order: str = "arrival_id") -> DataFrame:
    """One row per key: the first or last delivery by ``order``, or the mean value."""
    keys = list(keys)
    if keep == "mean":
        return df.groupBy(*keys).agg(F.avg(value).alias(value))
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if keep == "last" else F.min_by
    g = df.groupBy(*keys).agg(pick(F.struct(*rest), F.col(order)).alias("_r"))
    return g.select(*keys, *[F.col("_r." + c).alias(c) for c in rest])


def pivot_parameters(df: DataFrame, keys: Sequence[str], values: Mapping[str, str], agg: str = "mean",
                     order: str = "arrival_id") -> DataFrame:
    """Long (parameter_code, value) rows to one column per parameter, named by
    ``values`` (code -> column), with 'first', 'last' or 'mean' per key."""
    aggs = []
    for code, name in values.items():
        hit = F.col("parameter_code") == code
        if agg == "mean":
            aggs.append(F.avg(F.when(hit, F.col("value"))).alias(name))
        else:
            pick = F.max_by if agg == "last" else F.min_by
            aggs.append(pick(F.col("value"), F.when(hit, F.col(order))).alias(name))
    return df.filter(F.col("parameter_code").isin(*values)).groupBy(*keys).agg(*aggs)


def unpivot_parameters(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Wide columns (column -> parameter code) to long rows; NULL values kept."""
    m = df.select(*keys, *[F.col(c).cast("double").alias(code) for c, code in cols.items()])
    return m.unpivot(list(keys), list(cols.values()), "parameter_code", "value")


def station_matrix(df: DataFrame, roles: DataFrame, ts: str = "hour", value: str = "value") -> DataFrame:
    """Target and donor gauges side by side per time: ``roles`` maps site_id to
    a role name; repeated times are averaged and columns follow role order."""
    names = [r[0] for r in roles.select("role").distinct().orderBy("role").collect()]
    j = df.join(roles, "site_id")
    return j.groupBy(ts).pivot("role", names).agg(F.avg(value))


# --- joins -------------------------------------------------------------------------------------


def reconcile_stations(left: DataFrame, right: DataFrame, key: str = "site_id") -> DataFrame:
    """One-to-one full outer join; a repeated key on either side raises; ``origin``
    is 'both', 'left' or 'right'."""
    for name, side in (("left", left), ("right", right)):
        dup = side.groupBy(key).count().filter("count > 1").limit(1).count()
        if dup:
            raise ValueError(f"{name} side repeats {key}")
    lm = left.withColumn("_l", F.lit(True))
    rm = right.withColumn("_r", F.lit(True))
    j = lm.join(rm, key, "full")
    origin = F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left").otherwise("right")
    return j.withColumn("origin", origin).drop("_l", "_r")


def attach_metadata(df: DataFrame, dim: DataFrame, key: str = "site_id") -> DataFrame:
    """Many-to-one left join of a dimension; Spark picks the join from its measured size."""
    return df.join(dim, key, "left")


def subset_basins(df: DataFrame, ids: DataFrame, key: str = "basin_id") -> DataFrame:
    """Rows whose id appears in ``ids`` (semi-join)."""
    return df.join(ids.select(key), key, "left_semi")


def missing_stations(required: DataFrame, df: DataFrame, key: str = "site_id") -> DataFrame:
    """Requested stations with no rows in ``df`` (anti-join)."""
    return required.join(df.select(key), key, "left_anti")


def align_series(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Outer join on (keys, time) kept between the latest first time and the
    earliest last time of the two series, per key."""
    keys = list(keys)
    bl = left.groupBy(*keys).agg(F.min(ts).alias("_l0"), F.max(ts).alias("_l1"))
    br = right.groupBy(*keys).agg(F.min(ts).alias("_r0"), F.max(ts).alias("_r1"))
    b = bl.join(br, keys).select(*keys, F.greatest("_l0", "_r0").alias("_t0"), F.least("_l1", "_r1").alias("_t1"))
    j = left.join(right, [*keys, ts], "full").join(b, keys)
    return j.filter(F.col(ts).between(F.col("_t0"), F.col("_t1"))).drop("_t0", "_t1")


def join_covariate(df: DataFrame, other: DataFrame, keys: Sequence[str], ts: str, grain: str = "day",
                   how: str = "left", fill: Mapping[str, float] | None = None) -> DataFrame:
    """Join a covariate at a day or month grain; missing covariates take ``fill``."""
    keys = list(keys)
    o_cols = [c for c in other.columns if c not in keys and c != ts]
    o = other.groupBy(*keys, F.date_trunc(grain, F.col(ts)).alias("_g")).agg(*[F.avg(c).alias(c) for c in o_cols])
    j = df.withColumn("_g", F.date_trunc(grain, F.col(ts))).join(o, [*keys, "_g"], how).drop("_g")
    for c, v in (fill or {}).items():
        j = j.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return j


def nearest_join(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, tolerance_seconds: int,
                 value_cols: Sequence[str]) -> DataFrame:
    """As-of match: each left row takes the right row nearest in time within
    the tolerance (earlier on ties), NULL otherwise.

    Both sides are bucketed by time into tolerance-wide buckets; each distinct
    left (keys, time) meets right rows of its own and the two neighbouring
    buckets only, the nearest wins, and the match joins back on (keys, time),
    so left rows need no generated ids.
    """
    keys = list(keys)
    step = F.lit(tolerance_seconds)
    lt = left.select(*keys, ts).distinct().withColumn(
        "_b", F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / step))
    r = right.select(*keys, F.col(ts).alias("_rt"), *value_cols).withColumn(
        "_rb", F.floor(F.unix_seconds(F.col("_rt").cast("timestamp")) / step))
    r = r.select("*", F.explode(F.array(F.col("_rb") - 1, F.col("_rb"), F.col("_rb") + 1)).alias("_b"))
    j = lt.join(r, [*keys, "_b"])
    d = F.abs(F.unix_seconds(F.col(ts).cast("timestamp")) - F.unix_seconds(F.col("_rt").cast("timestamp")))
    j = j.withColumn("_d", d).filter(F.col("_d") <= tolerance_seconds)
    best = j.groupBy(*keys, ts).agg(F.min_by(F.struct(*value_cols, F.col("_rt").alias("matched_time")),
                                             F.struct("_d", "_rt")).alias("_m"))
    out = left.join(best, [*keys, ts], "left")
    return out.select(*left.columns, *[F.col("_m")[c].alias(c) for c in value_cols],
                      F.col("_m")["matched_time"].alias("matched_time"))


# --- unions, overlays and units ----------------------------------------------------------------


def union_sources(frames: Sequence[DataFrame], source_names: Sequence[str] | None = None) -> DataFrame:
    """Stack frames by column name (missing columns NULL), tagged with their source."""
    out = None
    for i, f in enumerate(frames):
        name = source_names[i] if source_names else str(i)
        f = f.withColumn("source", F.lit(name))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def overlay_series(base: DataFrame, new: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Values of ``new`` replace those of ``base`` at the same key and time. A NULL new value leaves the stored one."""
    on = [*keys, ts]
    names = [*base.columns, *(c for c in new.columns if c not in base.columns)]
    renamed = new.select(*on, *(F.col(c).alias(f"_new_{c}") for c in new.columns if c not in on))
    both = base.join(renamed, on, "full")

    def cell(name: str) -> Column:
        sides = [F.col(f"_new_{name}")] * (name in new.columns) + [F.col(name)] * (name in base.columns)
        return F.coalesce(*sides).alias(name)

    return both.select(*(F.col(c) if c in on else cell(c) for c in names))


def to_utc(df: DataFrame, ts: str, zone: str | Column) -> DataFrame:
    """Times to UTC. A time with an offset (``+01:00`` or ``Z``) is taken as it says, any other as wall-clock time in
    ``zone`` (a name, or a column of names). Text that is no time becomes NULL."""
    z = zone if isinstance(zone, Column) else F.lit(zone)
    text, parsed = F.col(ts).cast("string"), F.col(ts).try_cast("timestamp")
    return df.withColumn(ts, F.when(text.rlike(r"\d(Z|[+-]\d\d:?\d\d)$") & text.contains(":"), parsed)
                         .otherwise(F.to_utc_timestamp(parsed, z)))


# Unit factors to SI: (quantity, unit) -> multiplier.
UNIT_FACTORS = {
    ("flow", "ft3/s"): 0.028316846592, ("flow", "m3/s"): 1.0,
    ("length", "ft"): 0.3048, ("length", "m"): 1.0, ("length", "in"): 0.0254, ("length", "mm"): 0.001,
    ("area", "mi2"): 2_589_988.110336, ("area", "km2"): 1_000_000.0,
    ("volume", "af"): 1233.48183754752, ("volume", "m3"): 1.0,
}


def convert_units(value, quantity: str, source: str, target: str) -> Column:
    """Convert a value between units of one quantity (flow, length, area,
    volume; temperature 'F'/'C' is affine)."""
    v = col_(value)
    if quantity == "temperature":
        if (source, target) == ("F", "C"):
            return (v - 32) * 5 / 9
        if (source, target) == ("C", "F"):
            return v * 9 / 5 + 32
        return v
    return v * F.lit(UNIT_FACTORS[(quantity, source)] / UNIT_FACTORS[(quantity, target)])


def sediment_to_turbidity(ssc, k: float = 0.7) -> Column:
    """Turbidity (FNU) estimated from suspended-sediment concentration (mg/L)
    by a linear factor ``k``."""
    return col_(ssc) * F.lit(k)


# --- scaling, encoding and splits --------------------------------------------------------------


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULLs replaced by the column's exact median."""
    med = df.agg(*[F.median(c).alias(c) for c in cols]).first().asDict()
    return df.select(*[F.coalesce(F.col(c), F.lit(med[c])).alias(c) if c in cols else F.col(c) for c in df.columns])


def encode_labels(df: DataFrame, col: str, out: str | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Zero-based codes of the trimmed labels, sorted ascending or in ``order``."""
    out = out or col + "_code"
    t = F.trim(F.col(col))
    if order is not None:
        return df.withColumn(out, (F.array_position(F.array(*[F.lit(o) for o in order]), t) - 1).cast("int"))
    codes = df.select(t.alias("_v")).distinct().select("_v", (F.dense_rank().over(Window.orderBy("_v")) - 1)
                                                       .cast("int").alias(out))
    return df.withColumn("_v", t).join(codes, "_v", "left").drop("_v")


def fit_scaler(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean and sample std per key and column (std 0 or NULL becomes 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(c + "_mean"), F.stddev_samp(c).alias(c + "_std")]
    st = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    for c in cols:
        st = st.withColumn(c + "_std", F.when(F.coalesce(F.col(c + "_std"), F.lit(0.0)) == 0, 1.0)
                           .otherwise(F.col(c + "_std")))
    return st


def apply_scaler(df: DataFrame, stats: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 inverse: bool = False) -> DataFrame:
    """Standardize ``cols`` with fitted statistics, or undo it with ``inverse``."""
    if keys:
        j = df.join(stats, list(keys))
    else:
        # Statistics without keys are one row: they become literals.
        row = stats.first().asDict()
        j = df.select("*", *[F.lit(v).alias(k) for k, v in row.items() if k not in df.columns])
    for c in cols:
        m, s = F.col(c + "_mean"), F.col(c + "_std")
        j = j.withColumn(c, F.col(c) * s + m if inverse else (F.col(c) - m) / s)
    return j.select(*df.columns)


def random_split(df: DataFrame, test: float = 0.2, seed: int = 42, order: Sequence[str] = ()) -> DataFrame:
    """A seeded train/test label per row, from a hash of the columns in ``order`` (all if none are given).

    The draw depends on the values alone, so reruns agree whatever the partitions, and equal rows share a label.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *(order or df.columns)), 11) * 2.0 ** -53
    return df.withColumn("split", F.when(draw < test, "test").otherwise("train"))


def purged_split(df: DataFrame, keys: Sequence[str], ts: str, cuts: Sequence[float] = (0.70, 0.85),
                 gap: int = 0) -> DataFrame:
    """Chronological train / validation / test per key at position fractions,
    with ``gap`` rows purged before each boundary (labelled 'purged')."""
    w = Window.partitionBy(*keys).orderBy(ts)
    d = df.withColumn("_pos", F.row_number().over(w)).withColumn("_n", F.count("*").over(Window.partitionBy(*keys)))
    c1, c2 = (F.floor(F.col("_n") * c) for c in cuts)
    pos = F.col("_pos")
    split = (F.when(pos <= c1 - gap, "train").when(pos <= c1, "purged").when(pos <= c2 - gap, "validation")
             .when(pos <= c2, "purged").otherwise("test"))
    return d.withColumn("split", split).drop("_pos", "_n")


def rank_events(events: DataFrame, k: int, by: str = "duration_hours", keys: Sequence[str] = ("site_id", "level"),
                ts: str = "start_time") -> DataFrame:
    """The ``k`` longest (or largest ``by``) events per key, earlier first on ties, with their rank."""
    w = Window.partitionBy(*keys).orderBy(F.desc(by), F.col(ts))
    return events.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def binned_stats(df: DataFrame, keys: Sequence[str], x: str, y: str, edges: Sequence[float],
                 closed: str = "right") -> DataFrame:
    """Count and mean of ``y`` per key and bin of ``x`` on fixed edges, closed on one side."""
    out = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (F.col(x) > lo) & (F.col(x) <= hi) if closed == "right" else (F.col(x) >= lo) & (F.col(x) < hi)
        s = F.struct(F.lit(float(lo)).alias("bin_low"), F.lit(float(hi)).alias("bin_high"))
        out = F.when(cond, s) if out is None else out.when(cond, s)
    d = df.withColumn("_bin", out).filter(F.col("_bin").isNotNull())
    return d.groupBy(*keys, "_bin.bin_low", "_bin.bin_high").agg(F.count("*").alias("n"), F.avg(y).alias("mean"))


def fill_simple(df: DataFrame, keys: Sequence[str], ts: str, value: str, method: str = "ffill") -> DataFrame:
    """Fill NULL values forward ('ffill'), backward ('bfill') or with the series mean ('mean')."""
    from hydrospark.operators.sequence import with_last_known

    if method == "mean":
        return df.withColumn(value, F.coalesce(F.col(value), F.avg(value).over(Window.partitionBy(*keys))))
    d = with_last_known(df, keys, ts, value, forward=(method == "ffill"), prefix="_k_")
    return d.withColumn(value, F.coalesce(F.col(value), F.col("_k_value"))).drop("_k_ts", "_k_value")


def regularize(df: DataFrame, keys: Sequence[str], ts: str, seconds: int = 900) -> DataFrame:
    """Put every series on its full grid of multiples of ``seconds``, from its first to its last reading on the grid.
    Slots without a reading are NULL; readings off the grid are dropped, repeated ones averaged."""
    from hydrospark.operators.grid import time_grid

    keys = list(keys)
    step = seconds * 1_000_000
    d = df.filter(F.unix_micros(F.col(ts)) % step == 0)
    vals = [c for c in df.columns if c not in keys and c != ts]
    d = d.groupBy(*keys, ts).agg(*[F.avg(c).alias(c) for c in vals])
    b = d.groupBy(*keys).agg(F.min(ts).alias("_t0"), F.max(ts).alias("_t1"))
    return time_grid(b, keys, "_t0", "_t1", seconds, ts).join(d, [*keys, ts], "left")
