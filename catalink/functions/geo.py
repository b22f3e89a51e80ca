"""Distances on the earth, as native column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = 6371000.0) -> Column:
    """Great-circle distance by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def earth_xyz(lat: Column, lon: Column, radius: float = 6378168.0) -> tuple[Column, Column, Column]:
    """Earth-centred cartesian coordinates of a position."""
    la, lo = F.radians(lat), F.radians(lon)
    r = F.lit(radius)
    return r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)


def chord_to_arc(chord: Column, radius: float = 6378168.0) -> Column:
    """Arc length of a chord: 2R asin(c / 2R), pi R beyond the diameter."""
    ratio = chord / F.lit(2.0 * radius)
    return F.when(ratio > 1, F.lit(math.pi * radius)).otherwise(F.lit(2.0 * radius) * F.asin(ratio))


def chord(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))


def earth_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                     radius: float = 6378168.0) -> Column:
    """Great-circle distance from the earth-centred chord."""
    a = earth_xyz(lat1, lon1, radius)
    b = earth_xyz(lat2, lon2, radius)
    return chord_to_arc(chord(*a, *b), radius)
