"""Station networks: connected groups of stations within a linking distance.

Candidate pairs come from a grid on the unit sphere (3-D cells), never from a cross
join. Cells are small enough that all stations of one cell are within the linking
distance of each other; such a cell is linked as a star to its smallest station, so a
crowded cell costs one edge per station instead of all pairs. Only stations of different,
neighbouring cells are paired and checked with the great-circle distance. Stations at
identical coordinates always share a cell.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions.geo import chord_for_km, haversine_km, unit_vector
from cirrus.operators.components import component_labels


def _cells(stations: DataFrame, side: float) -> DataFrame:
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return stations.select(
        "station_id", "lat", "lon",
        F.floor(x / side).cast("long").alias("cx"),
        F.floor(y / side).cast("long").alias("cy"),
        F.floor(z / side).cast("long").alias("cz"))


def candidate_edges(stations: DataFrame, km: float) -> DataFrame:
    """Undirected edges (src < dst) that connect every pair within ``km``.

    Cell side is chord/sqrt(3), so a cell's diagonal is within the linking chord; two
    points closer than the chord lie at most two cells apart on each axis.
    """
    chord = chord_for_km(km)
    side = chord / math.sqrt(3.0)
    cells = _cells(stations, side).cache()
    # Inside a cell: a star to the cell's smallest station.
    first = cells.groupBy("cx", "cy", "cz").agg(F.min("station_id").alias("hub"))
    stars = (cells.join(first, ["cx", "cy", "cz"])
             .where(F.col("station_id") != F.col("hub"))
             .select(F.col("hub").alias("src"), F.col("station_id").alias("dst")))
    # Across cells: probe the neighbouring cells that sort after this one, once per pair.
    reach = math.ceil(chord / side)
    offsets = [o for o in itertools.product(range(-reach, reach + 1), repeat=3) if o > (0, 0, 0)]
    offs = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                               for dx, dy, dz in offsets]))
    probes = (cells.withColumn("o", offs).select("*", "o.*")
              .select(F.col("station_id").alias("a"), F.col("lat").alias("alat"),
                      F.col("lon").alias("alon"),
                      (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
                      (F.col("cz") + F.col("dz")).alias("cz")))
    near = (probes.join(cells, ["cx", "cy", "cz"])
            .where(haversine_km(F.col("alat"), F.col("alon"), F.col("lat"), F.col("lon")) <= km)
            .select(F.least("a", "station_id").alias("src"), F.greatest("a", "station_id").alias("dst")))
    return stars.unionByName(near).distinct()


def station_networks(stations: DataFrame, km: float = 25.0) -> DataFrame:
    """Per station: the network (smallest station id in it) and the network's size."""
    points = stations.select("station_id", "lat", "lon")
    labels = component_labels(candidate_edges(points, km)).withColumnRenamed("node", "station_id")
    found = (points.select("station_id").join(labels, "station_id", "left")
             .select("station_id", F.coalesce("component", "station_id").alias("network_id")))
    sizes = found.groupBy("network_id").agg(F.count(F.lit(1)).cast("long").alias("network_size"))
    return found.join(sizes, "network_id").select("station_id", "network_id", "network_size")


def network_temperature_check(staged: DataFrame, stations: DataFrame, km: float = 25.0) -> DataFrame:
    """Each daily temperature against the median of the other stations of its network that day.

    The temperatures of a network's day are sorted once; without the own reading, the median is
    one or two places further where that stands before the middle.
    """
    networks = station_networks(stations, km).select("station_id", "network_id")
    rows = (staged.where(F.col("weather_date").isNotNull() & F.col("temp_celsius").isNotNull())
            .select("station_id", "weather_date", "temp_celsius").join(networks, "station_id"))
    day = rows.groupBy("network_id", "weather_date").agg(F.sort_array(F.collect_list("temp_celsius")).alias("all"))
    others = F.size("all") - 1
    own = F.array_position("all", F.col("temp_celsius"))

    def other(n: Column) -> Column:
        return F.get("all", (n + F.when(n + 1 >= own, 1).otherwise(0)).cast("int"))

    median = F.when(others > 0, (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2)
    return (rows.join(day, ["network_id", "weather_date"])
            .select("station_id", "weather_date", "network_id", "temp_celsius",
                    others.cast("long").alias("other_stations"), median.alias("median_others_c"))
            .withColumn("deviation_c", F.round(F.col("temp_celsius") - F.col("median_others_c"), 3)))
