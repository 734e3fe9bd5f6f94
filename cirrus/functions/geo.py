"""Great-circle geometry on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian point on the unit sphere; chord length grows monotonically with distance."""
    p, l_ = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l_), F.cos(p) * F.sin(l_), F.sin(p)


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere matching a great-circle distance."""
    return 2.0 * math.sin(km / (2.0 * EARTH_RADIUS_KM))
