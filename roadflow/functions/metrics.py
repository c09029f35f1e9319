"""Derived columns of the star schema and the enriched readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.schemas import EVENING_PEAK, MORNING_PEAK, OFF_PEAK

# Key of the time member that stands for readings without a usable time.
MISSING_TIME_KEY = -(2**63)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_key(ts: Column | str) -> Column:
    """Surrogate key of a time member: microseconds since 1970-01-01 of the wall-clock time.

    The key is a pure function of the timestamp, so every job that needs the key of a
    reading computes it instead of joining the time dimension, and reloads give the same
    ids. The missing time maps to the smallest bigint, which no real time reaches.
    """
    diff = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))
    return F.coalesce(diff.cast("bigint"), F.lit(MISSING_TIME_KEY).cast("bigint"))


def peak_category(hour: Column | str) -> Column:
    """Morning Peak for hours 7-9, Evening Peak for 16-18, anything else Off Peak."""
    h = _col(hour)
    name_m, lo_m, hi_m = MORNING_PEAK
    name_e, lo_e, hi_e = EVENING_PEAK
    return F.when(h.between(lo_m, hi_m), name_m).when(h.between(lo_e, hi_e), name_e).otherwise(OFF_PEAK)


def rounded_2(x: Column) -> Column:
    """Round half away from zero to 2 decimals on the shortest decimal form of the double."""
    return F.round(x, 2)


def vehicles_per_unit_density(volume: Column | str, density: Column | str) -> Column:
    """Volume divided by density, 2 decimals; null when density is 0."""
    d = _col(density)
    return rounded_2(F.try_divide(_col(volume), F.when(d != 0, d)))


def total_emissions_estimate(emissions: Column | str, volume: Column | str) -> Column:
    """Emission level times volume, 2 decimals."""
    return rounded_2(_col(emissions) * _col(volume))


def label_id(text: Column | str, labels: Sequence[str]) -> Column:
    """1-based position of the text among ``labels`` (exact, case-sensitive), else null."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), _col(text))
    return F.when(pos > 0, pos)


def speed_in_kmh(speed: Column | str, unit: Column | str) -> Column:
    """Speed in km/h: metres per second (unit exactly ``mps``) times 3.6, others unchanged."""
    s = _col(speed)
    return F.when(_col(unit) == F.lit("mps"), s * F.lit(3.6)).otherwise(s)
