"""Distance from each pickup to the nearest cab that was set free shortly before.

Pickups and cabs meet by time slot, each moved once. Within a slot they are
compared by cells. The cells are small at first; only pickups that found no
cab within a cell's width go on to wider ones, so busy places never compare
all pickups with all cabs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.geo import EARTH_RADIUS_KM
from zonewise.operators.joins import checked_broadcast
from zonewise.session import Workspace

# Widths of the cells in degrees, about 200 m, 1 km and 5 km; the last search has no cells.
CELL_DEGREES = (0.002, 0.01, 0.05)
PICKUP = ["pickup_lat", "pickup_lon", "pickup_datetime"]
# Rows of either side that a unit of work holds, and pairs that it compares at a time.
UNIT_ROWS = 200_000
PAIRS = 1_000_000
def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def free_cabs(trips: DataFrame, minutes: int) -> DataFrame:
    """Places where cabs were set free, per time slot of `minutes`: first and last time.

    A pickup looks at its own slot up to its time, and at the end of the slot
    before. For that, a place's first and last free cab in a slot say all, so
    a busy taxi rank is one row per slot.
    """
    slot = F.floor(F.col("free") / (minutes * 60_000_000))
    freed = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime")).dropna(subset=["dropoff_lat", "dropoff_lon"]).withColumn("free", _micros("dropoff_datetime"))
    return freed.groupBy("dropoff_lat", "dropoff_lon", slot.alias("slot")).agg(
        F.min("free").alias("first_free"), F.max("free").alias("last_free"))


def _km(lat: np.ndarray, lon: np.ndarray, other_lat: np.ndarray, other_lon: np.ndarray) -> np.ndarray:
    a = (np.sin(np.radians(other_lat - lat) / 2) ** 2
         + np.cos(np.radians(lat)) * np.cos(np.radians(other_lat)) * np.sin(np.radians(other_lon - lon) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


def _cells(slot: np.ndarray, lat: np.ndarray, lon: np.ndarray, degrees: float) -> tuple[np.ndarray, int]:
    """A number for each row's slot and cell, next to that of the cells beside it, and how far the cells above are."""
    across, up = int(360 / degrees) + 4, int(180 / degrees) + 4
    x, y = (np.floor(v / degrees).astype(np.int64) + n // 2 for v, n in ((lon, across), (lat, up)))
    return (slot * up + y) * across + x, across


def nearest_in_slots(seekers: list[np.ndarray], cabs: list[np.ndarray], window: int) -> np.ndarray:
    """Km from each seeker (slot, lat, lon, at) to the nearest of `cabs` (slot, lat, lon, first, last); infinite without one.

    A cab counts if it is in the seeker's slot and was free within `window` before `at`.
    """
    slots, lat, lon, at = seekers
    cab_slots, cab_lat, cab_lon, first, last = cabs
    known = np.unique(slots)
    slots, cab_slots = np.searchsorted(known, slots), np.searchsorted(known, cab_slots)
    best, left = np.full(len(at), np.inf), np.arange(len(at))
    for degrees in (*CELL_DEGREES, None):
        if degrees is None:
            cell, own, rows, side = cab_slots, slots[left], (0,), 0
        else:
            cell, up = _cells(cab_slots, cab_lat, cab_lon, degrees)
            own, rows, side = _cells(slots[left], lat[left], lon[left], degrees)[0], (-up, 0, up), 1
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        for row in rows:
            low = np.searchsorted(cell, own + (row - side), "left")
            n = np.searchsorted(cell, own + (row + side), "right") - low
            ends = np.cumsum(n)
            start = 0
            while start < len(left):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] - n[start] + PAIRS, "right")))
                some = n[start:stop]
                owner = np.repeat(left[start:stop], some)
                cab = order[np.arange(len(owner)) + np.repeat(low[start:stop] - (np.cumsum(some) - some), some)]
                fits = (first[cab] <= at[owner]) & (last[cab] >= at[owner] - window)
                owner, cab = owner[fits], cab[fits]
                np.minimum.at(best, owner, _km(lat[owner], lon[owner], cab_lat[cab], cab_lon[cab]))
                start = stop
        if degrees is not None:
            # So far the 3 x 3 cells around a pickup miss no cab: it is the distance to a meridian so many degrees away.
            safe = np.arcsin(np.cos(np.radians(lat[left])) * np.sin(np.radians(degrees))) * (EARTH_RADIUS_KM * (1 - 1e-9))
            left = left[~(best[left] <= safe)]
    return best


def nearest_free_cab(trips: DataFrame, ws: Workspace, minutes: int = 15) -> DataFrame:
    """Distinct pickups (place and time) with `trips`, how many start there, and `cab_km` to the nearest free cab.

    Free are the cabs whose trip ended at most `minutes` before the pickup or
    at that moment; `cab_km` is null if there is none. Trips that end no later
    than they start, or have no end, set no cab free, so no trip finds its own.
    Pickups and dropoffs need a position and a pickup time.

    Quiet slots share units of work. The pickups and cabs of a very busy slot
    are cut into parts, and each part of one meets each part of the other.
    """
    window = minutes * 60_000_000
    cabs = ws.save(free_cabs(trips, minutes), "free_cabs").withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    pickups = ws.save(trips.groupBy(*PICKUP).agg(F.count(F.lit(1)).alias("trips")), "pickups").withColumn("at", _micros("pickup_datetime"))
    pickups = pickups.withColumn("slot", F.floor(F.col("at") / window))
    parts = lambda rows, name: rows.groupBy("slot").agg(F.ceil(F.count(F.lit(1)) / UNIT_ROWS).cast("int").alias(name),
                                                        F.count(F.lit(1)).alias(f"n_{name}"))
    slots = ws.save(parts(pickups, "pickup_parts").join(parts(cabs, "cab_parts"), "slot", "left").fillna(
        {"cab_parts": 1, "n_cab_parts": 0}), "slots")
    units = math.ceil((slots.agg(F.sum(F.col("n_pickup_parts") + F.col("n_cab_parts"))).first()[0] or 1) / UNIT_ROWS)
    whole = (F.col("pickup_parts") == 1) & (F.col("cab_parts") == 1)
    unit = F.when(whole, F.pmod(F.xxhash64("slot"), F.lit(units))).otherwise(F.col("slot"))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    one = lambda place, name: F.pmod(F.xxhash64(*place), name).cast("int")
    slots = checked_broadcast(slots.select("slot", "pickup_parts", "cab_parts", whole.alias("whole"), unit.alias("unit")))
    keys = ["whole", "unit", "i", "j"]
    seekers = pickups.join(slots, "slot").withColumn("i", one(PICKUP, "pickup_parts")).withColumn("j", every("cab_parts"))
    near = cabs.join(slots, "slot").withColumn("j", one(["dropoff_lat", "dropoff_lon"], "cab_parts")).withColumn(
        "i", every("pickup_parts"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        arrays = lambda table, *names: [table[name].to_numpy() for name in names]
        km = nearest_in_slots(arrays(left, "slot", "pickup_lat", "pickup_lon", "at"),
                              arrays(right, "slot", "dropoff_lat", "dropoff_lon", "first_free", "last_free"), window)
        return left.select([*PICKUP, "trips"]).append_column("cab_km", pa.array(km, mask=~np.isfinite(km)))

    seekers = seekers.select(*keys, "slot", *PICKUP, "at", "trips")
    # The keys get aliases, as those of both sides come from one table.
    near = near.select(*(F.col(key).alias(key) for key in keys), "slot", "dropoff_lat", "dropoff_lon", "first_free", "last_free")
    schema = pickups.select(*PICKUP, "trips", F.lit(None).cast("double").alias("cab_km")).schema
    found = seekers.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInArrow(search, schema)
    return found.groupBy(*PICKUP).agg(F.first("trips").alias("trips"), F.min("cab_km").alias("cab_km"))
