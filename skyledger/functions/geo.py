"""Distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs; exactly 0 if they are equal."""
    sin_dlat = F.sin(F.radians(point_b["latitude"] - point_a["latitude"]) / 2)
    sin_dlon = F.sin(F.radians(point_b["longitude"] - point_a["longitude"]) / 2)
    cos_product = F.cos(F.radians(point_a["latitude"])) * F.cos(
        F.radians(point_b["latitude"])
    )
    haversine = F.greatest(
        F.lit(0.0),
        F.least(F.lit(1.0), sin_dlat * sin_dlat + cos_product * sin_dlon * sin_dlon),
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))


def to_ecef_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Cartesian (ECEF) coordinates, which need no special handling at the poles or the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance between its endpoints."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
