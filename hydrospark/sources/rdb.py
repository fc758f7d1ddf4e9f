"""Tab-delimited rating files landed as text bodies.

A body holds ``#`` comment lines (some ``# key=value``), a name row (for
example ``INDEP SHIFT DEP STOR``), a type row, then one knot per line.
Comments and blanks are dropped and the name row read inside each file's row;
data lines are then exploded to rows, so parsing is linear in the file length
and needs no shuffle until knots are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def body_lines(body: str = "body") -> Column:
    """Lines of a body with trailing carriage returns removed."""
    return F.transform(F.split(F.col(body), "\n"), lambda l: F.regexp_replace(l, "\r$", ""))


def table_lines(body: str = "body") -> Column:
    """Non-comment, non-blank lines: name row, type row, then data rows."""
    return F.filter(body_lines(body), lambda l: ~l.startswith("#") & (F.trim(l) != ""))


def _num(s: Column) -> Column:
    v = F.trim(s).try_cast("double")
    return F.when(~F.isnan(v), v)


def rating_points(files: DataFrame, keep=("site_id", "rating_type", "retrieved_at"),
                  stage_col: str = "INDEP", flow_col: str = "DEP") -> DataFrame:
    """One row per data line of each file: file_id, kept columns, ``line_no``,
    ``stage``, ``discharge`` and ``ok`` (false when either side fails to parse,
    is NULL, NaN or negative).

    The name row is read once per file; data lines become rows, so parsing
    stays linear in the file length.
    """
    keep = [c for c in keep if c in files.columns]
    f = files.select("file_id", *keep, table_lines().alias("_lines"))
    names = F.transform(F.split(F.element_at("_lines", 1), "\t"), lambda n: F.trim(n))
    f = f.select("file_id", *keep,
                 F.array_position(names, stage_col).cast("int").alias("_is"),
                 F.array_position(names, flow_col).cast("int").alias("_iq"),
                 F.posexplode(F.slice("_lines", 3, F.greatest(F.size("_lines") - 2, F.lit(1))))
                 .alias("line_no", "line"))
    fields = F.split("line", "\t")
    st = F.when(F.col("_is") > 0, _num(F.get(fields, F.col("_is") - 1)))
    q = F.when(F.col("_iq") > 0, _num(F.get(fields, F.col("_iq") - 1)))
    ok = F.coalesce(st.isNotNull() & q.isNotNull() & (st >= 0) & (q >= 0), F.lit(False))
    return f.select("file_id", *keep, "line_no", st.alias("stage"), q.alias("discharge"), ok.alias("ok"))


def rating_knots(files: DataFrame, keep=("site_id", "rating_type", "retrieved_at")) -> DataFrame:
    """Valid, distinct (stage, discharge) knots per file as rows."""
    p = rating_points(files, keep)
    cols = ["file_id", *[c for c in keep if c in files.columns]]
    return p.filter("ok").select(*cols, "stage", "discharge").distinct()


def rating_line_counts(files: DataFrame) -> DataFrame:
    """Per file: data lines, invalid lines dropped, repeated lines dropped and knots kept."""
    p = rating_points(files, ("site_id",))
    per_knot = (p.filter("ok").groupBy("file_id", "stage", "discharge").agg(F.count("*").alias("n")))
    knots = per_knot.groupBy("file_id").agg(F.count("*").alias("knots"),
                                            (F.sum("n") - F.count("*")).alias("repeated_lines"))
    lines = p.groupBy("file_id", "site_id").agg(F.count("line_no").alias("data_lines"),
                                                F.count_if(~F.col("ok")).alias("invalid_lines"))
    out = lines.join(knots, "file_id", "left")
    return out.select("file_id", "site_id", "data_lines", "invalid_lines",
                      F.coalesce("repeated_lines", F.lit(0)).cast("long").alias("repeated_lines"),
                      F.coalesce("knots", F.lit(0)).cast("long").alias("knots"))


def header_metadata(files: DataFrame) -> DataFrame:
    """``# key=value`` header lines as (file_id, key, value); the last line wins a repeated key."""
    lines = files.select("file_id", F.posexplode(body_lines()).alias("pos", "line"))
    meta = lines.filter(F.col("line").startswith("#") & F.col("line").contains("="))
    text = F.regexp_replace(F.col("line"), r"^#\s*", "")
    eq = F.instr(text, "=")
    key = F.regexp_replace(F.lower(F.trim(F.substr(text, F.lit(1), eq - 1))), r"\s+", "_")
    value = F.trim(F.substr(text, eq + 1))
    kv = meta.select("file_id", "pos", key.alias("key"), value.alias("value")).filter(F.col("key") != "")
    return kv.groupBy("file_id", "key").agg(F.max_by("value", "pos").alias("value"))
