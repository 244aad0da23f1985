"""Rounding, exact means and the alert and health rules.

Means of rounded readings often land exactly on a rounding tie, and a mean of
doubles depends on the order in which partial sums meet, so it can round
differently after a repartition. Means are therefore taken in decimal: each
double is cast to its shortest decimal form, summed exactly, divided, and
rounded half away from zero. NaN is left out of means; the maximum keeps it,
since Spark orders NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantpulse.schema import (
    ALERT_THRESHOLD,
    BAND_OK,
    BAND_OVERHEAT,
    BAND_WARM,
    CRITICAL,
    NORMAL,
    WARM_THRESHOLD,
)

# Decimal type in which means are summed: 20 integer digits, 10 fraction digits.
EXACT_DECIMAL = "decimal(30,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a double half away from zero on its shortest decimal form (80.05 -> 80.1).
    Null and NaN stay as they are."""
    return F.round(_col(c), places)


def finite(c: Column | str) -> Column:
    """The value, or null when it is NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def exact_decimal(c: Column | str) -> Column:
    """The value as an exact decimal; NaN and out-of-range values become null."""
    return finite(c).try_cast(EXACT_DECIMAL)


def exact_mean(c: Column | str, places: int) -> Column:
    """Aggregate: mean of the non-null, non-NaN values, rounded half away from zero
    to ``places`` and returned as a double; null when there are none."""
    return F.round(F.avg(exact_decimal(c)), places).cast("double")


def is_hot(temperature: Column | str, threshold: float = ALERT_THRESHOLD) -> Column:
    """True above the threshold (strictly) or for NaN; false for null."""
    t = _col(temperature)
    return F.coalesce((t > F.lit(threshold)) | F.isnan(t), F.lit(False))


def alert_status(max_temperature: Column | str, threshold: float = ALERT_THRESHOLD) -> Column:
    """'CRITICAL' when the maximum is above the threshold or NaN, else 'NORMAL' (null included)."""
    return F.when(is_hot(max_temperature, threshold), F.lit(CRITICAL)).otherwise(F.lit(NORMAL))


def health_band(
    temperature: Column | str,
    warm: float = WARM_THRESHOLD,
    hot: float = ALERT_THRESHOLD,
) -> Column:
    """'OVERHEAT ALERT' above ``hot`` or NaN, 'WARM' above ``warm``, otherwise 'OK'.
    Both bounds are strict; null is 'OK'."""
    t = _col(temperature)
    return (
        F.when(is_hot(t, hot), F.lit(BAND_OVERHEAT))
        .when(t > F.lit(warm), F.lit(BAND_WARM))
        .otherwise(F.lit(BAND_OK))
    )
