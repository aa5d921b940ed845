"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewatch.config import SurveillanceConfig


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time ----

def window_start_ms(ms: str | Column, window_ms: int) -> Column:
    """Start of the epoch-aligned window holding ``ms`` (floor, also below 0)."""
    m = col(ms)
    return F.try_subtract(m, F.pmod(m, F.lit(window_ms)))


#: Epoch milliseconds of the first and last instant in years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def usable_ms(ms: str | Column) -> Column:
    """Epoch milliseconds, or NULL outside years 1 to 9999: one absurd time must not stop a job.

    Every sum or product of trade times goes through this, because a 64-bit
    time near the limits overflows.
    """
    m = col(ms)
    return F.when(m.between(FIRST_MS, LAST_MS), m)


def millis_to_ts(ms: str | Column) -> Column:
    """The instant, or NULL outside years 1 to 9999."""
    return F.timestamp_millis(usable_ms(ms))


def window_end_ms(start_ms: str | Column, window_ms: int) -> Column:
    """End of the window that begins at ``start_ms``; NULL beyond 64 bits."""
    return F.try_add(col(start_ms), F.lit(window_ms))


def ts_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in the session time zone (UTC)."""
    return F.date_format(col(ts), "yyyy-MM-dd HH:mm:ss")


def iso_from_millis(ms: str | Column) -> Column:
    """UTC ISO-8601 text with '+00:00'; six fraction digits, none on a whole second."""
    m = col(ms)
    frac = F.pmod(m, F.lit(1000))
    base = F.date_format(millis_to_ts(m), "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(base,
                 F.when(frac == 0, F.lit("")).otherwise(
                     F.concat(F.lit("."), F.lpad((frac * 1000).cast("string"), 6, "0"))),
                 F.lit("+00:00")))


def iso_now_text(ts: str | Column) -> Column:
    """A timestamp as UTC ISO-8601 text with microseconds and '+00:00'."""
    return F.date_format(col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3_600_000_000.0)


# ---------------------------------------------------------------- json ----

def is_one_json_value(text: str | Column) -> Column:
    """Whether a text is one JSON value with nothing after it; bare NaN counts as a number.

    JSON readers stop after the first value.  Inside an array, anything that
    follows it breaks the array or makes a second element.
    """
    t = col(text)
    plain = F.when(t.contains("NaN"), F.regexp_replace(t, r"([:,\[]\s*)NaN\b", "$10")).otherwise(t)
    wrapped = F.json_array_length(F.concat(F.lit("["), plain, F.lit("]"))) == 1
    closed_early = t.contains("]") & F.try_parse_json(F.concat(F.lit('{"v":'), plain, F.lit("}"))).isNull()
    return F.coalesce(wrapped & ~closed_early, F.lit(False))


# ---------------------------------------------------------------- math ----

def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no ANSI division error)."""
    return F.try_divide(col(num), col(den))


def zscore(value: str | Column, mean: str | Column, sd: str | Column) -> Column:
    """(value - mean) / sd when sd > 0, else 0.0.

    A NULL or zero deviation (one trade, a constant price) scores 0.0; NaN
    compares above every number, so a NaN deviation yields NaN.
    """
    v, m, s = col(value), col(mean), col(sd)
    return F.when(s > 0, (v - m) / s).otherwise(F.lit(0.0))


def is_finite(c: str | Column) -> Column:
    x = col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_anomalous(z: str | Column, cfg: SurveillanceConfig) -> Column:
    return F.abs(col(z)) > F.lit(cfg.alert_threshold)


def severity(z: str | Column, cfg: SurveillanceConfig) -> Column:
    a = F.abs(col(z))
    return (F.when(a > F.lit(cfg.critical_threshold), F.lit("CRITICAL"))
            .when(a > F.lit(cfg.alert_threshold), F.lit("HIGH"))
            .otherwise(F.lit("NORMAL")))


def alert_type(z: str | Column, cfg: SurveillanceConfig) -> Column:
    return (F.when(F.abs(col(z)) > F.lit(cfg.alert_threshold), F.lit("PRICE_ANOMALY"))
            .otherwise(F.lit("NORMAL")))


# --------------------------------------------------------------- store ----

def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Round half away from zero to a decimal; NULL when it does not fit."""
    return col(c).try_cast(f"decimal({precision},{scale})")


def fits_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """True when a non-NULL finite double is representable at that precision."""
    x = col(c)
    return x.isNull() | (is_finite(x) & to_decimal(x, precision, scale).isNotNull())


def uuid_from_key(*cols: str | Column) -> Column:
    """Deterministic UUID-shaped text from a key: same key, same id, on any run."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("\u0000")) for c in cols]
    h = F.md5(F.concat_ws("\u0001", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


# ---------------------------------------------------------------- text ----

def render_double(c: str | Column, places: int = 6) -> Column:
    """Round to ``places`` and print in plain notation with trailing zeros cut
    (at least one digit after the point); NULL prints 'None'."""
    x = F.round(col(c), places)
    fixed = x.try_cast(f"decimal(38,{places})").cast("string")
    trimmed = F.regexp_replace(fixed, r"(\.\d*?[1-9])0+$|\.0+$", "$1")
    with_point = F.when(F.instr(trimmed, ".") == 0, F.concat(trimmed, F.lit(".0"))).otherwise(trimmed)
    return (F.when(x.isNull(), F.lit("None"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(with_point))


def render_bool(c: str | Column) -> Column:
    x = col(c)
    return F.when(x.isNull(), F.lit("None")).when(x, F.lit("True")).otherwise(F.lit("False"))


def render_text(c: str | Column) -> Column:
    return F.coalesce(col(c).cast("string"), F.lit("None"))


def render_ts(c: str | Column) -> Column:
    x = col(c)
    return F.when(x.isNull(), F.lit("None")).otherwise(
        F.concat(F.date_format(x, "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00")))
