"""Column expressions shared by the operators.

Everything here builds native Spark ``Column`` expressions, so they run inside
whole-stage codegen with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel written by the gauge feed for "no value".
MISSING_SENTINEL = -999999.0
# Sentinel used by basin streamflow records for "no value".
BASIN_MISSING = -999.0

# Unit conversions.
CFS_PER_CMS = 35.3146667215      # cubic feet per second in one cubic metre per second
METRES_PER_FOOT = 0.3048
# Runoff depth factor, mm/day per (cfs per square mile), kept at the published value.
RUNOFF_MM_PER_CFS_SQMI = 0.9826
# Machine epsilon for doubles, used to guard percentage errors.
DOUBLE_EPS = 2.220446049250313e-16

# Parameter codes of the gauge feed.
DISCHARGE = "00060"
STAGE = "00065"
TURBIDITY = "63680"

# Flood levels in increasing order, with their gauge_sites column and label.
FLOOD_LEVELS = [
    ("action", "action_stage_ft", "Action"),
    ("minor", "minor_flood_stage_ft", "Minor Flood"),
    ("moderate", "moderate_flood_stage_ft", "Moderate Flood"),
    ("major", "major_flood_stage_ft", "Major Flood"),
]
BELOW_ACTION = "Below Action Stage"

# Spellings of "include this gauge" accepted in the hand-kept gauge list.
TRUTHY_TOKENS = ["true", "1", "yes", "y"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(value) -> Column:
    """True when a gauge value is null, NaN or the -999999 sentinel."""
    v = col_(value)
    return v.isNull() | F.isnan(v) | (v == F.lit(MISSING_SENTINEL))


def clean_value(value) -> Column:
    """The gauge value with null, NaN and -999999 turned into NULL."""
    v = col_(value)
    return F.when(is_missing(v), F.lit(None).cast("double")).otherwise(v)


def clean_flow(value) -> Column:
    """Basin streamflow with null, NaN and negatives (including -999) as NULL."""
    v = col_(value)
    return F.when(v.isNull() | F.isnan(v) | (v < 0), F.lit(None).cast("double")).otherwise(v)


def nan_to_null(value) -> Column:
    v = col_(value)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def normalize_site_id(raw, width: int = 8) -> Column:
    """Canonical gauge id: trim, drop a leading ``USGS-`` (any case) and one
    trailing ``.0``; an all-digit rest shorter than ``width`` is left-padded with
    zeros and never truncated. Anything else gives NULL."""
    s = F.regexp_replace(col_(raw), r"^\s+|\s+\z", "")
    s = F.regexp_replace(s, r"^(?i)USGS-", "")
    s = F.regexp_replace(s, r"\.0\z", "")
    digits = s.rlike(r"^[0-9]+\z")
    padded = F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)
    return F.when(digits, padded)


def is_truthy(flag) -> Column:
    """True for include flags spelled true/1/yes/y in any case, after trimming."""
    return F.coalesce(F.lower(F.trim(col_(flag))).isin(TRUTHY_TOKENS), F.lit(False))


def qualifier_tokens(qualifiers) -> Column:
    """Comma-separated qualifier codes as an array of trimmed tokens (NULL stays NULL)."""
    return F.transform(F.split(col_(qualifiers), ","), lambda t: F.trim(t))


def has_token(qualifiers, token: str) -> Column:
    """True when the qualifier list holds ``token``; false for NULL qualifiers."""
    return F.coalesce(F.array_contains(qualifier_tokens(qualifiers), F.lit(token)), F.lit(False))


# Rain readings: 'T' (trace) reads as this depth in inches.
TRACE_RAIN_IN = 0.005


def parse_precip(raw) -> Column:
    """Hourly rain text to inches: trimmed; 'T' is a trace (0.005); a number may
    carry one trailing 's' (suspect flag); anything else is NULL."""
    s = F.trim(col_(raw))
    number = F.regexp_extract(s, r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))s?$", 1)
    return (F.when(s == "T", F.lit(TRACE_RAIN_IN))
            .when(number != "", number.cast("double"))
            .otherwise(F.lit(None).cast("double")))


def precip_parses(raw) -> Column:
    """True when trimmed rain text is a decimal number, optionally with one trailing 's'."""
    s = F.trim(col_(raw))
    return F.coalesce(s.rlike(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)s?$"), F.lit(False))


def epoch_micros(ts) -> Column:
    return F.unix_micros(col_(ts))


def floor_time(ts, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def ceil_hour(ts) -> Column:
    """Round a timestamp up to the next whole hour; an exact hour stays."""
    step = 3_600_000_000
    m = epoch_micros(ts)
    r = F.pmod(m, F.lit(step))
    return F.timestamp_micros(F.when(r == 0, m).otherwise(m - r + step))


def hours_between(later, earlier) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(3_600_000_000.0)


def minutes_between(later, earlier) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(60_000_000.0)


def add_seconds(ts, seconds) -> Column:
    """Timestamp plus a number of seconds (may be a Column)."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(epoch_micros(ts) + (s * 1_000_000).cast("long"))


def on_grid(ts, seconds: int) -> Column:
    """True when a timestamp is an exact multiple of ``seconds`` (UTC)."""
    return F.pmod(epoch_micros(ts), F.lit(seconds * 1_000_000)) == 0


def pct_full(storage, capacity) -> Column:
    return F.lit(100.0) * col_(storage) / col_(capacity)


def round_half_away(x, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitude)."""
    return F.round(col_(x), digits)


def _poly(r: Column, coefs) -> Column:
    """Horner evaluation with coefficients from the highest power down."""
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * r + F.lit(c)
    return acc


# Coefficients of Wichura (1988), Algorithm AS 241 (PPND16), highest power
# first: central region numerator and denominator, then the two tail regions.
_AS241_A = [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
            45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
            133.14166789178437745, 3.387132872796366608]
_AS241_B = [5226.495278852854561, 28729.085735721942674, 39307.89580009271061,
            21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
            42.313330701600911252, 1.0]
_AS241_C = [0.00077454501427834140764, 0.0227238449892691845833, 0.24178072517745061177,
            1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
            4.6303378461565452959, 1.42343711074968357734]
_AS241_D = [1.05075007164441684324e-9, 0.0005475938084995344946, 0.0151986665636164571966,
            0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
            2.05319162663775882187, 1.0]
_AS241_E = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
            0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
            5.4637849111641143699, 6.6579046435011037772]
_AS241_F = [2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
            0.0007868691311456132591, 0.0148753612908506148525, 0.13692988092273580531,
            0.59983220655588793769, 1.0]


def inverse_normal(p) -> Column:
    """Standard normal quantile of ``p`` in (0, 1) by Wichura's AS 241 (about
    16 significant digits), as a native expression; NULL outside (0, 1)."""
    p = col_(p)
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(r_c, _AS241_A) / _poly(r_c, _AS241_B)
    tail_p = F.when(q <= 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(r - F.lit(1.6), _AS241_C) / _poly(r - F.lit(1.6), _AS241_D)
    far = _poly(r - F.lit(5.0), _AS241_E) / _poly(r - F.lit(5.0), _AS241_F)
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(signed))


def normal_cdf(x) -> Column:
    """Standard normal CDF via erfc (Numerical Recipes' Chebyshev fit, |err| < 1.2e-7)."""
    z = F.abs(col_(x)) / F.sqrt(F.lit(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    # Coefficients of the erfc approximation, lowest power first.
    coefs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
             0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        poly = poly * t + F.lit(c)
    erfc = t * F.exp(-z * z + poly)
    upper = F.lit(0.5) * erfc
    return F.when(col_(x) >= 0, F.lit(1.0) - upper).otherwise(upper)
