"""Great-circle distance and distance-decay expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance between two points given in degrees."""
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lon_term = F.sin(F.radians(lon2 - lon1) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # For antipodal points, rounding can push the haversine slightly above 1, where the arcsine is undefined.
    half_angle = F.nanvl(F.asin(F.sqrt(F.abs(haversine))), F.lit(math.pi / 2))
    return 2 * EARTH_RADIUS_KM * half_angle


def gaussian_decay(distance_km: Column, sigma_km: float) -> Column:
    """Return the Gaussian kernel weight: 1 at zero distance and about 0.61 at ``sigma_km``."""
    return F.exp(distance_km**2 / (-2.0 * sigma_km**2))


def has_position(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are present. Station lists use latitude 0 as a missing-value sentinel."""
    return latitude.isNotNull() & longitude.isNotNull() & (latitude != 0)
