"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str,
                 lng2: Column | str, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; NULL when any coordinate is NULL or NaN.

    The argument of asin is clamped with ``when`` rather than ``least`` because ``least``
    skips NULL and would turn a missing coordinate into half the circumference."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (lat1, lng1, lat2, lng2)]
    a1, o1, a2, o2 = cols
    dphi = F.radians(a2 - a1)
    dlam = F.radians(o2 - o1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(a1)) * F.cos(F.radians(a2)) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    dist = F.lit(2.0 * radius) * F.asin(F.sqrt(a))
    missing = None
    for c in cols:
        m = c.isNull() | F.isnan(c)
        missing = m if missing is None else (missing | m)
    return F.when(~missing, dist)
