"""Geodesy over whole columns.

* UTM zone 23 south on GRS80 (EPSG:31983) by the Krüger series of the
  transverse Mercator projection (third order in the third flattening, which
  stays far below a millimetre within a few hundred kilometres of the
  central meridian).
* Ellipsoidal WGS84 distance by Vincenty's inverse formula, iterated a fixed
  number of times in vectorised NumPy.
* Planar distance in projected metres.

Projections and planar distances are native column expressions.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# EPSG:31983: GRS80 ellipsoid, central meridian -45°, scale 0.9996,
# false easting 500 000 m, false northing 10 000 000 m.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
UTM_LON0_DEG = -45.0
UTM_K0 = 0.9996
UTM_E0 = 500000.0
UTM_N0 = 10000000.0

# WGS84 ellipsoid for distances.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

_N = GRS80_F / (2 - GRS80_F)
_RECT_A = GRS80_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_ECC = 2 * math.sqrt(_N) / (1 + _N)
# Krüger series coefficients (forward alpha, inverse beta, latitude delta).
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16,
    13 * _N**2 / 48 - 3 * _N**3 / 5,
    61 * _N**3 / 240,
)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)


def _lit(v: float) -> Column:
    return F.lit(float(v))


def utm_xy(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Easting and northing in metres of (lat, lon) degrees."""
    phi = F.radians(lat)
    dlam = F.radians(lon - _lit(UTM_LON0_DEG))
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - _lit(_ECC) * F.atanh(_lit(_ECC) * s))
    xi1 = F.atan2(t, F.cos(dlam))
    eta1 = F.atanh(F.sin(dlam) / F.sqrt(_lit(1.0) + t * t))
    xi = xi1
    eta = eta1
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + _lit(a) * F.sin(_lit(2 * j) * xi1) * F.cosh(_lit(2 * j) * eta1)
        eta = eta + _lit(a) * F.cos(_lit(2 * j) * xi1) * F.sinh(_lit(2 * j) * eta1)
    x = _lit(UTM_E0) + _lit(UTM_K0 * _RECT_A) * eta
    y = _lit(UTM_N0) + _lit(UTM_K0 * _RECT_A) * xi
    return x, y


def utm_latlon(x: Column, y: Column) -> tuple[Column, Column]:
    """Inverse projection: degrees of (x, y) metres."""
    xi = (y - _lit(UTM_N0)) / _lit(UTM_K0 * _RECT_A)
    eta = (x - _lit(UTM_E0)) / _lit(UTM_K0 * _RECT_A)
    xi1 = xi
    eta1 = eta
    for j, b in enumerate(_BETA, start=1):
        xi1 = xi1 - _lit(b) * F.sin(_lit(2 * j) * xi) * F.cosh(_lit(2 * j) * eta)
        eta1 = eta1 - _lit(b) * F.cos(_lit(2 * j) * xi) * F.sinh(_lit(2 * j) * eta)
    chi = F.asin(F.sin(xi1) / F.cosh(eta1))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + _lit(d) * F.sin(_lit(2 * j) * chi)
    lam = F.atan2(F.sinh(eta1), F.cos(xi1))
    return F.degrees(phi), _lit(UTM_LON0_DEG) + F.degrees(lam)


def with_utm(df, lat: str = "lat", lon: str = "lon", x: str = "x", y: str = "y"):
    """Add projected metres to a point table."""
    cx, cy = utm_xy(F.col(lat), F.col(lon))
    return df.withColumns({x: cx, y: cy})


def planar_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance between projected points."""
    return F.hypot(x1 - x2, y1 - y2)


def with_geodesic(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str,
                  iterations: int = 5) -> DataFrame:
    """Add ``out``: WGS84 ellipsoidal distance in metres (Vincenty's inverse formula).

    The iteration on the auxiliary longitude takes a fixed number of steps.
    Within a few hundred kilometres each step gains about two orders of
    magnitude (the flattening), so five steps are exact to well below a
    millimetre at city scale.  Null when any coordinate is null; 0 for
    identical points.

    The steps are computed by NumPy on Arrow batches: as column expressions
    they make one method that is too long for the JVM to compile, so every row
    would be interpreted.
    """
    def distance(lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array) -> pa.Array:
        points = (c.to_numpy(zero_copy_only=False) for c in (lat1, lon1, lat2, lon2))
        return pa.array(geodesic_np(*points, iterations), pa.float64())

    ends = [F.col(c).cast("double") for c in (lat1, lon1, lat2, lon2)]
    known = ends[0].isNotNull() & ends[1].isNotNull() & ends[2].isNotNull() & ends[3].isNotNull()
    return df.withColumn(out, F.when(known, F.arrow_udf(distance, "double")(*ends)))


def geodesic_np(lat1, lon1, lat2, lon2, iterations: int = 5):
    """The distances of ``with_geodesic`` for arrays (used inside vectorised tasks)."""
    import numpy as np

    f = WGS84_F
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    big_l = np.radians(np.asarray(lon2) - np.asarray(lon1))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()

    def terms(lam):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = np.arctan2(ss, cs)
        with np.errstate(invalid="ignore", divide="ignore"):
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / np.where(ss == 0, 1.0, ss))
            c2a = 1.0 - sa * sa
            c2m = np.where(c2a == 0, 0.0, cs - 2.0 * su1 * su2 / np.where(c2a == 0, 1.0, c2a))
        return ss, cs, sig, sa, c2a, c2m

    for _ in range(iterations):
        ss, cs, sig, sa, c2a, c2m = terms(lam)
        cc = f / 16 * c2a * (4.0 + f * (4.0 - 3.0 * c2a))
        nxt = big_l + (1.0 - cc) * f * sa * (sig + cc * ss * (c2m + cc * cs * (-1.0 + 2.0 * c2m * c2m)))
        lam = np.where(ss == 0, lam, nxt)
    ss, cs, sig, sa, c2a, c2m = terms(lam)
    usq = c2a * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
    big_a = 1.0 + usq / 16384.0 * (4096.0 + usq * (-768.0 + usq * (320.0 - 175.0 * usq)))
    big_b = usq / 1024.0 * (256.0 + usq * (-128.0 + usq * (74.0 - 47.0 * usq)))
    d_sigma = big_b * ss * (c2m + big_b / 4.0 * (cs * (-1.0 + 2.0 * c2m * c2m)
                                                  - big_b / 6.0 * c2m * (-3.0 + 4.0 * ss * ss) * (-3.0 + 4.0 * c2m * c2m)))
    return np.where(ss == 0, 0.0, WGS84_B * big_a * (sig - d_sigma))
