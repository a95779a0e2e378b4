"""Spherical geometry as native column expressions (degrees in, degrees out)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reference location for paleolatitudes (degrees north, degrees east).
DEFAULT_REF_LAT = 64.0
DEFAULT_REF_LON = 28.0


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def _clamp(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0))


def wrap_360(lon) -> Column:
    """Longitude into [0, 360)."""
    return F.pmod(_c(lon), F.lit(360.0))


def wrap_180(lon) -> Column:
    """Longitude into [-180, 180)."""
    w = wrap_360(lon)
    return F.when(w >= 180.0, w - 360.0).otherwise(w)


def cos_distance(lat1, lon1, lat2, lon2) -> Column:
    """Clamped cosine of the great-circle distance of two points."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2) - _c(lon1))
    return _clamp(F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl))


def angular_distance(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in degrees."""
    return F.degrees(F.acos(cos_distance(lat1, lon1, lat2, lon2)))


def paleolatitude(pole_lat, pole_lon, ref_lat=DEFAULT_REF_LAT, ref_lon=DEFAULT_REF_LON) -> Column:
    """Latitude of the reference point relative to the paleopole: 90 − distance."""
    return F.lit(90.0) - angular_distance(ref_lat, ref_lon, pole_lat, pole_lon)


def predicted_inclination(paleolat) -> Column:
    """Dipole inclination tan I = 2 tan λ, in degrees."""
    return F.degrees(F.atan(F.lit(2.0) * F.tan(F.radians(_c(paleolat)))))


def predicted_declination(pole_lat, pole_lon, ref_lat=DEFAULT_REF_LAT, ref_lon=DEFAULT_REF_LON) -> Column:
    """Bearing from the reference point to the pole, in [0, 360)."""
    pp, pr = F.radians(_c(pole_lat)), F.radians(_c(ref_lat))
    dl = F.radians(_c(pole_lon) - _c(ref_lon))
    y = F.sin(dl) * F.cos(pp)
    x = F.cos(pr) * F.sin(pp) - F.sin(pr) * F.cos(pp) * F.cos(dl)
    return F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """(x, y, z) of a point on the unit sphere."""
    p, lam = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)


def vector_lon(x, y) -> Column:
    """Longitude in [0, 360) of a vector."""
    return F.pmod(F.degrees(F.atan2(_c(y), _c(x))), F.lit(360.0))


def vector_lat(x, y, z) -> Column:
    """Latitude of a vector (any length)."""
    return F.degrees(F.atan2(_c(z), F.sqrt(_c(x) * _c(x) + _c(y) * _c(y))))


def destination(lat, lon, distance, bearing) -> tuple[Column, Column]:
    """Point reached along ``bearing`` (clockwise from north) after ``distance`` degrees.

    Returns (lat, lon) with lon in [-180, 180).
    """
    p, lam = F.radians(_c(lat)), F.radians(_c(lon))
    d, b = F.radians(_c(distance)), F.radians(_c(bearing))
    lat2 = F.asin(_clamp(F.sin(p) * F.cos(d) + F.cos(p) * F.sin(d) * F.cos(b)))
    lon2 = lam + F.atan2(F.sin(b) * F.sin(d) * F.cos(p), F.cos(d) - F.sin(p) * F.sin(lat2))
    return F.degrees(lat2), wrap_180(F.degrees(lon2))


def equal_area_xy(dec, inc) -> tuple[Column, Column]:
    """Lambert equal-area (Schmidt) coordinates of a direction, lower hemisphere folded."""
    r = F.sqrt(F.lit(2.0)) * F.sin(F.radians(F.lit(90.0) - F.abs(_c(inc))) / 2.0)
    d = F.radians(_c(dec))
    return r * F.sin(d), r * F.cos(d)


def polarity(inc) -> Column:
    """'down' for inclination ≥ 0, 'up' below (no polarity flip)."""
    return F.when(_c(inc) >= 0, "down").when(_c(inc) < 0, "up")
