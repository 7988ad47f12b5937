"""Connected components of large graphs, and devices grouped by shared positions.

Components are found by alternating two steps over the edge list. The *large star* links
every neighbour greater than a node to the least node it can see; the *small star* links
every neighbour not greater than a node to the least of them. Both keep the graph
connected and shorten its paths, so the number of rounds grows with the logarithm of the
longest chain, and no round limit is needed: the loop ends when the edges are stars.

The graph of devices and positions is never expanded into device pairs: each position
contributes one edge from every device to the least device seen there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.text import integer_value


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a``, the least of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an edge, ``component`` being the least node
    reachable from it. Edges with a null end and loops are ignored."""
    ends = edges.select(F.col(left).alias("_l"), F.col(right).alias("_r")).filter("_l != _r")
    e = ends.select(F.greatest("_l", "_r").alias("a"), F.least("_l", "_r").alias("b"))
    e = e.distinct().checkpoint()
    state = None
    while True:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        large = large.distinct()
        small = large.join(_least_neighbour(large), "a")
        small = small.select(F.explode(F.array(F.struct("b", "_m"), F.struct(F.col("a").alias("b"), "_m"))).alias("s"))
        e = small.select(F.col("s.b").alias("a"), F.col("s._m").alias("b")).filter("a != b").distinct().checkpoint()
        # Equal edge lists have equal counts and equal sums of edge hashes.
        now = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == state:
            break
        state = tuple(now)
    roots = e.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def position_edges(rows: DataFrame) -> DataFrame:
    """Distinct (device, position) pairs of rows whose coordinates are 64-bit integers."""
    lat = integer_value(F.col("latitude"), 64)
    lon = integer_value(F.col("longitude"), 64)
    e = rows.select("deviceId", lat.alias("_lat"), lon.alias("_lon")).filter(
        F.col("deviceId").isNotNull() & F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    )
    return e.distinct()


def connected_devices(edges: DataFrame) -> DataFrame:
    """``deviceId, group_id`` of every device with a neighbour, where group_id is the least
    device id of its component."""
    edges = edges.checkpoint()
    first = edges.groupBy("_lat", "_lon").agg(F.min("deviceId").alias("_first"))
    links = edges.join(first, ["_lat", "_lon"]).select("deviceId", "_first")
    return connected_components(links, "deviceId", "_first").select(
        F.col("node").alias("deviceId"), F.col("component").alias("group_id")
    )


def colocated_device_groups(rows: DataFrame) -> DataFrame:
    """Devices in components of at least two devices, with the component's least id and size."""
    comp = connected_devices(position_edges(rows)).checkpoint()
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, ["group_id"]).select("deviceId", "group_id", "group_size")
