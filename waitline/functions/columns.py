"""Scalar column rules: categories, hour buckets, exact rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wait categories by posted standby minutes, first match wins:
# NULL -> NO_DATA, <= 15 SHORT, <= 30 MODERATE, <= 60 LONG, else VERY_LONG.
WAIT_CATEGORY_BOUNDS = [(15, "SHORT"), (30, "MODERATE"), (60, "LONG")]

# Weather codes (WMO) by lower bound, checked after precipitation > 0 (RAINY):
# >= 95 STORMY, >= 61 DRIZZLE, >= 3 CLOUDY, else CLEAR.
WEATHER_CODE_BOUNDS = [(95, "STORMY"), (61, "DRIZZLE"), (3, "CLOUDY")]

# Temperature categories in degrees Fahrenheit by lower bound:
# >= 95 VERY_HOT, >= 85 HOT, >= 75 WARM, >= 65 MILD, else COOL.
TEMPERATURE_BOUNDS = [(95, "VERY_HOT"), (85, "HOT"), (75, "WARM"), (65, "MILD")]

VERY_LONG_WAIT = 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wait_category(wait="standby_wait") -> Column:
    """Classify a standby wait; negatives count as SHORT, NULL as NO_DATA."""
    w = _col(wait)
    expr = F.when(w.isNull(), F.lit("NO_DATA"))
    for bound, label in WAIT_CATEGORY_BOUNDS:
        expr = expr.when(w <= bound, F.lit(label))
    return expr.otherwise(F.lit("VERY_LONG"))


def weather_condition(precipitation="precipitation_mm", code="weather_code") -> Column:
    """Order-sensitive weather label; NULL inputs fail their tests and fall through."""
    p, c = _col(precipitation), _col(code)
    expr = F.when(F.coalesce(p > 0, F.lit(False)), F.lit("RAINY"))
    for bound, label in WEATHER_CODE_BOUNDS:
        expr = expr.when(F.coalesce(c >= bound, F.lit(False)), F.lit(label))
    return expr.otherwise(F.lit("CLEAR"))


def temp_category(temperature="temperature_f") -> Column:
    """Temperature label; a NULL temperature falls through to COOL."""
    t = _col(temperature)
    expr = None
    for bound, label in TEMPERATURE_BOUNDS:
        cond = F.coalesce(t >= bound, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("COOL"))


def hour_bucket(ts="collected_at") -> Column:
    """Floor a timestamp to the hour (UTC when the session zone is UTC)."""
    return F.date_trunc("hour", _col(ts))


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits that tell rows apart by ``columns``, as two numbers (NULL equals NULL).

    They take a fraction of the memory and shuffle of whole rows. Which values are
    missing counts too, as the hash passes over NULLs.
    """
    missing = F.concat(F.lit(""), *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), missing, *columns).alias(f"_digest_{seed}") for seed in (1, 2)]


def mean_half_up(total: Column, count: Column, places: int = 6) -> Column:
    """Exact mean of integers rounded half-up (away from zero) to ``places``.

    ``total`` is the integer sum and ``count`` the number of values, both
    produced by a partial/final hash aggregate. The rounding runs once per
    group on decimal(38,0) operands: the quotient is made an exact multiple
    before dividing, so nothing is rounded twice and no long can overflow.
    """
    scale = 10 ** places
    s = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    numerator = F.abs(s) * F.lit(2 * scale) + c
    denominator = c * F.lit(2)
    quotient = (numerator - numerator % denominator) / denominator
    return F.when(c > 0, (F.signum(s) * quotient.cast("double")) / F.lit(float(scale)))


def wait_mean(wait="standby_wait", places: int = 6) -> Column:
    """Aggregate expression: mean wait rounded half-up to ``places`` decimals."""
    w = _col(wait)
    return mean_half_up(F.sum(w.cast("long")), F.count(w), places)
