"""Nearest-centre assignment against small centre sets.

Centre sets are models: a few dozen centres per zone set and period.

* Trip-scale tables use `nearest_udf`: the sets travel with a vectorised
  pandas UDF and each Arrow batch is one numpy distance matrix per set.
* Small aggregates (zones per era and period) use `nearest_in`: each set is
  one array row, broadcast-joined on its key and searched with array
  functions inside the JVM.

Both are one pass over the points with no shuffle; ties go to the lower
cluster id. Of large sets, only blocks of centres near a point are searched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.geo import EARTH_RADIUS_KM, haversine_km
from zonewise.operators.joins import checked_broadcast


def centre_arrays(centres: DataFrame, by: list[str], out: str = "centres",
                  id_col: str = "cluster_id", lat: str = "centroid_lat",
                  lon: str = "centroid_lon") -> DataFrame:
    """One row per `by` group holding its centres as array<struct<cluster_id, lat, lon>>."""
    item = F.struct(F.col(id_col).alias("cluster_id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    return centres.groupBy(*by).agg(F.sort_array(F.collect_list(item)).alias(out))


def nearest_in(centres: Column | str, lat: Column | str, lon: Column | str) -> Column:
    """struct<km, cluster_id> of the nearest centre in an array column (null for a null array)."""
    centres = F.col(centres) if isinstance(centres, str) else centres
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.array_min(F.transform(
        centres,
        lambda c: F.struct(haversine_km(lat, lon, c["lat"], c["lon"]).alias("km"),
                           c["cluster_id"].alias("cluster_id"))))


def mean_nearest_km(points: Column | str, centres: Column | str) -> Column:
    """Mean over an array of points of the least km to an array of centres."""
    points = F.col(points) if isinstance(points, str) else points
    centres = F.col(centres) if isinstance(centres, str) else centres
    dists = F.transform(points, lambda p: nearest_in(centres, p["lat"], p["lon"])["km"])
    return F.aggregate(dists, F.lit(0.0), lambda acc, d: acc + d) / F.size(dists)


def collect_centre_sets(centres: DataFrame, keys: list[str], id_col: str = "cluster_id",
                        lat: str = "centroid_lat", lon: str = "centroid_lon",
                        max_centres: int = 100_000) -> dict[tuple, list[tuple]] | None:
    """Centre sets keyed by `keys` as [(cluster_id, lat, lon), ...] in id order.

    None when there are more than `max_centres` centres in all: the sets are
    a model small enough to ship with a function, not data.
    """
    small = centres.select(*keys, id_col, lat, lon).limit(max_centres + 1).collect()
    if len(small) > max_centres:
        return None
    sets: dict[tuple, list[tuple]] = {}
    for r in small:
        sets.setdefault(tuple(r[k] for k in keys), []).append((r[id_col], r[lat], r[lon]))
    return {k: sorted(v) for k, v in sets.items()}


def centre_search(centres: list[tuple], block: int = 256) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, int]]:
    """A function that finds the nearest of `centres` (id, lat, lon, in id order) for arrays of latitudes and longitudes.

    It returns ids, km and the number of distances it computed. Centres are
    kept in blocks of neighbours. A point is compared with the block that
    seems nearest first, then only with blocks that may hold a centre as near
    as the one found. The result is that of a full search, ties included.
    """
    # The helpers live inside so that they travel with a UDF by value;
    # executors need numpy and pandas, not this package.
    radius = EARTH_RADIUS_KM

    def haversine(lat1, lon1, lat2, lon2):
        a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
        return 2 * radius * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))

    def neighbours(lat, lon):
        """Row numbers in groups of up to `block`: strips of latitude, cut by longitude."""
        strips = max(1, round((len(lat) / block) ** 0.5))
        for strip in np.array_split(np.argsort(lat, kind="stable"), strips):
            strip = strip[np.argsort(lon[strip], kind="stable")]
            for start in range(0, len(strip), block):
                yield np.sort(strip[start:start + block])

    def on_sphere(lat, lon):
        return np.stack((np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)), axis=-1)

    ids = np.array([c[0] for c in centres])
    c_lat, c_lon = np.radians(np.array([c[1:] for c in centres], dtype=float)).T
    blocks = list(neighbours(c_lat, c_lon))
    # A ball around each block, in the space that holds the unit sphere.
    places = [on_sphere(c_lat[own], c_lon[own]) for own in blocks]
    middles = np.array([place.mean(axis=0) for place in places])
    reaches = np.array([np.linalg.norm(place - middle, axis=1).max() for place, middle in zip(places, middles)])

    def search_part(lat, lon, best, km):
        """Fill `best` (row numbers of centres) and `km`; returns the number of distances."""
        # No centre of a block is nearer to a point than this, as a straight line.
        least = np.linalg.norm(on_sphere(lat, lon)[:, None] - middles, axis=2) - reaches
        first, computed = np.argmin(least, axis=1), least.size
        for again in (False, True):
            for i, own in enumerate(blocks):
                if again:
                    straight = 2 * np.sin(np.minimum(km / (2 * radius), np.pi / 2))
                    rows = np.flatnonzero((first != i) & (least[:, i] <= straight + 1e-9))
                else:
                    rows = np.flatnonzero(first == i)
                if len(rows):
                    d = haversine(lat[rows, None], lon[rows, None], c_lat[None, own], c_lon[None, own])
                    computed += d.size
                    near = np.argmin(d, axis=1)
                    found, near = d[np.arange(len(rows)), near], own[near]
                    closer = (found < km[rows]) | ((found == km[rows]) & (near < best[rows]))
                    best[rows[closer]], km[rows[closer]] = near[closer], found[closer]
        return computed

    def search(lat, lon):
        lat, lon = np.radians(lat), np.radians(lon)
        best, km, computed = np.zeros(len(lat), dtype=int), np.full(len(lat), np.inf), 0
        for start in range(0, len(lat), 4096):
            part = slice(start, start + 4096)
            computed += search_part(lat[part], lon[part], best[part], km[part])
        return ids[best], km, computed

    return search


def nearest_udf(sets: dict[str, list[tuple]], static: list[tuple] | None, block: int = 256):
    """Vectorised nearest-centre search: a pandas UDF over (key, lat, lon) Arrow batches.

    Returns struct<cluster_id, km, static_cluster_id, static_km>: the nearest
    centre of the set named by the row's key, and of the `static` set. The
    centre sets are a small model shipped with the function, like a fitted
    k-means model; up to `block` centres are compared at a time (see
    `centre_search`), which bounds the memory of a task.
    """
    schema = "cluster_id int, km double, static_cluster_id int, static_km double"
    searches = {key: centre_search(centres, block) for key, centres in sets.items()}
    static_search = centre_search(static, block) if static else None

    @F.pandas_udf(schema)
    def nearest(key: pd.Series, lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        n = len(key)
        out = pd.DataFrame({"cluster_id": pd.array([None] * n, dtype="Int32"),
                            "km": np.full(n, np.nan),
                            "static_cluster_id": pd.array([None] * n, dtype="Int32"),
                            "static_km": np.full(n, np.nan)})
        la = lat.to_numpy(dtype=float, na_value=np.nan)
        lo = lon.to_numpy(dtype=float, na_value=np.nan)
        valid = ~(np.isnan(la) | np.isnan(lo))
        keys = key.astype(object).to_numpy()
        for k, search in searches.items():
            sel = np.nonzero(valid & (keys == k))[0]
            if len(sel):
                ids, km, _ = search(la[sel], lo[sel])
                out.loc[sel, "cluster_id"] = ids
                out.loc[sel, "km"] = km
        if static_search:
            sel = np.nonzero(valid)[0]
            if len(sel):
                ids, km, _ = static_search(la[sel], lo[sel])
                out.loc[sel, "static_cluster_id"] = ids
                out.loc[sel, "static_km"] = km
        out["km"] = out["km"].astype("Float64")
        out["static_km"] = out["static_km"].astype("Float64")
        return out

    return nearest


def attach_centres(points: DataFrame, centres: DataFrame, on: list[str] | dict[str, str],
                   out: str = "centres") -> DataFrame:
    """Left-join the centre array of each point's group (broadcast after a size check).

    `on` maps point columns to centre-set columns when their names differ.
    """
    if isinstance(on, dict):
        renamed = centres
        for p_col, c_col in on.items():
            renamed = renamed.withColumnRenamed(c_col, p_col)
        keys = list(on)
        centres = renamed
    else:
        keys = list(on)
    small = checked_broadcast(centres.select(*keys, out))
    return points.join(small, keys, "left")
