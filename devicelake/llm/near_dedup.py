"""Groups of near-identical documents by circulant MinHash and exact verification.

Two fixed permutations of the 32-bit integers give a whole signature: the first scatters a
document's shingles, the second, circularly shifted by one more place for each coordinate,
ranks them; a coordinate is the least rank. Coordinates are cut into bands, and documents
that agree on a band are candidates. With 40 bands of 6, a pair at a similarity of 0.8 is
missed about five times in a million, and closer pairs far less often. Lower similarities get
more and shorter bands, so that they are missed no more often.

How candidates become groups, without all pairs of a group:

1. Documents with equal shingle sets are one node, named by a hash of the set.
2. Every node is compared with one *pivot*, the least node it often shares bands with. In a
   group of copies nearly all nodes have the same pivot, so this is linear.
3. In bands that still hold nodes of different groups, every node is compared with a few heads
   of the band, which is linear as well, and unites nearly all that belong together. Only nodes
   then left outside their band's largest group are compared with the rest of the band, after each
   node has met the pivot that is usual in its bands. Nodes with the same pivot have kept how they
   differ from it, which gives their exact overlap on the spot; others go through a 2-bit sketch of
   their signatures first.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.llm.tables import DOCUMENT, computed, text_key
from devicelake.llm.words import mixed, shingle_sets
from devicelake.operators.graph import connected_components
from devicelake.session import new_run_dir, ship_package

COORDINATES = 240
SIGNATURE = "doc_id long, text_key long, n_shingles long, set_hi long, set_lo long, bands array<long>, sketch array<long>"


def limits(percent: int) -> tuple[int, int]:
    """Coordinates in a band, and the most 2-bit pieces of two signatures that may differ, for pairs
    at a similarity of ``percent`` hundredths. At 80, 36 of 240 pieces differ on average, with a
    standard deviation of 5.5, and more than 68 rule a pair out."""
    if not 5 <= percent <= 100:
        raise ValueError("percent must be from 5 to 100: signatures don't find pairs less similar")
    alike = min(percent, 80) / 100
    rows = next(r for r in (6, 5, 4, 3, 2, 1) if (1 - alike**r) ** (COORDINATES // r) < 6e-6)
    differ = 0.75 * (1 - alike)
    return rows, int(COORDINATES * differ + 5.8 * (COORDINATES * differ * (1 - differ)) ** 0.5)


def _scatter(x: np.ndarray) -> np.ndarray:
    """The first permutation: a bijection of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def _rank(x: np.ndarray, spare: np.ndarray) -> None:
    """The second permutation, in place."""
    x *= np.uint32(0x9E3779B1)
    for shift, factor in ((15, 0x85EBCA77), (13, 0xC2B2AE3D)):
        np.right_shift(x, np.uint32(shift), out=spare)
        x ^= spare
        x *= np.uint32(factor)


_SHIFTS = np.arange(COORDINATES, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least rank under each circular shift, for a non-empty set of shingle hashes."""
    places = _scatter((shingles >> np.uint64(32)).astype(np.uint32))
    least = np.full(COORDINATES, 0xFFFFFFFF, dtype=np.uint32)
    for a in range(0, len(places), 256):
        x = places[None, a : a + 256] - _SHIFTS
        _rank(x, np.empty_like(x))
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _signatures(shingle_words: int, band_rows: int):
    bands = COORDINATES // band_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, high, low, signs = [], [], [], []
            for s in shingle_sets(batch.column(2), shingle_words):
                counts.append(len(s))
                high.append(mixed(s).sum(dtype=np.uint64))
                low.append(mixed(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64))
                signs.append(signature(s) if len(s) else np.zeros(COORDINATES, dtype=np.uint32))
            signs = np.array(signs, dtype=np.uint64).reshape(-1, COORDINATES)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signs), 1))
            for r in range(band_rows):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signs[:, r::band_rows])
            two = np.zeros((len(signs), 256), dtype=np.uint64)
            two[:, :COORDINATES] = signs & np.uint64(3)
            sketch = (two.reshape(-1, 8, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                    pa.array(np.array(high, dtype=np.uint64).view(np.int64)), pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                    _lists(keys, bands), _lists(sketch, 8),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_hi", "set_lo", "bands", "sketch"],
            )

    return run


def _lists(values: np.ndarray, width: int) -> pa.ListArray:
    ends = np.arange(0, values.size + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), shingle_words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    return run


def _kept(rows: DataFrame, folder: str) -> DataFrame:
    """Rows written to the shared folder and read from there, so that lost executors cost nothing."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) with the set sizes ``n_a`` and ``n_b``, and ``shared``, the
    number of shingles that both hold. If ``b`` shares half of its shingles, ``differs``
    lists those that only one of them holds."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(one, "a").join(two, "b")
    both = computed(both, n_a=F.size("_a"), n_b=F.size("_b"), shared=F.size(F.array_intersect("_a", "_b")))
    differs = F.concat(F.array_except("_b", "_a"), F.array_except("_a", "_b"))
    return both.select(*pairs.columns, "n_a", "n_b", "shared", F.when(2 * F.col("shared") >= F.col("n_b"), differs).alias("differs"))


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _sketch_distance() -> Column:
    def differing(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    return F.aggregate(F.zip_with("sketch_a", "sketch_b", differing), F.lit(0), lambda total, x: total + x)


# What a node takes to its bands; ``differs`` holds the shingles that only the node or only its pivot
# has, and ``common`` counts those that both have. Without a pivot close to it, the three are null.
CARRIED = ["node", "component", "n", "sketch", "pivot", "n_pivot", "common", "differs"]
# Each constant orders node hashes in its own way, and its least node of a band is one of the band's heads.
HEAD_ORDERS = [k * 0x1E3779B97F4A7C15 & 0x7FFFFFFFFFFFFFFF for k in range(1, 9)]
PART_NODES = 2000


def _side(rows: DataFrame, end: str, *keys: str) -> DataFrame:
    return rows.select(*keys, *[F.col(c).alias(f"{c}_{end}") for c in CARRIED])


def _with_heads(placed: DataFrame) -> DataFrame:
    """Every node of a band beside each of the band's heads, of which there are at most eight."""
    heads = placed.groupBy("band").agg(*[F.min(F.col("node").bitwiseXOR(F.lit(k))).bitwiseXOR(F.lit(k)).alias(f"_{i}") for i, k in enumerate(HEAD_ORDERS)])
    heads = heads.select("band", F.explode(F.array_distinct(F.array(*[f"_{i}" for i in range(len(HEAD_ORDERS))]))).alias("node"))
    return _side(placed, "a", "band").join(_side(placed.join(heads, ["band", "node"]), "b", "band"), "band").filter("component_a != component_b")


def _with_usual_pivots(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """``placed`` with nodes compared anew with the pivot that most nodes of their bands have, unless that
    is theirs already. One comparison for each node lets pairs of a band be told exactly."""
    usual = placed.filter("pivot is not null").groupBy("band", "pivot").agg(F.count(F.lit(1)).alias("_c")).groupBy("band").agg(F.max(F.struct("_c", "pivot")).alias("u"))
    known = placed.select("band", "node", F.col("pivot").alias("_own")).join(usual, "band")
    best = known.groupBy("node", "_own", "u.pivot").agg(F.sum("u._c").alias("_c")).groupBy("node", "_own").agg(F.max(F.struct("_c", "pivot")).alias("u"))
    anew = best.filter(~F.col("_own").eqNullSafe(F.col("u.pivot"))).select(F.col("node").alias("a"), F.col("u.pivot").alias("b"))
    found = _at_pivot(_overlap(anew, sets)).select("node", F.struct("pivot", "n_pivot", "common", "differs").alias("_new"))
    given = [F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in ("pivot", "n_pivot", "common", "differs")]
    return placed.join(found, "node", "left").select("band", "node", "component", "n", "sketch", *given)


def _at_pivot(compared: DataFrame) -> DataFrame:
    """What nodes ``a`` close to their pivot ``b`` carry of it."""
    return compared.filter("differs is not null").select(
        F.col("a").alias("node"), F.col("b").alias("pivot"), F.col("n_b").alias("n_pivot"), F.col("shared").alias("common"), "differs")


def _with_outsiders(placed: DataFrame) -> DataFrame:
    """Every node outside the band's largest group beside the band's nodes of other groups. A large
    band is split into parts, which meet all of its outsiders in tasks of their own."""
    groups = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("_c"))
    groups = groups.groupBy("band").agg(F.max_by("component", F.struct("_c", "component")).alias("main"), F.ceil(F.sum("_c") / PART_NODES).cast("int").alias("parts"))
    placed = placed.join(groups, "band")
    outside = placed.filter("component != main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = placed.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    pairs = _side(outside, "a", "band", "part").join(_side(split, "b", "band", "part", "main"), ["band", "part"])
    return pairs.filter("component_a != component_b and (component_b = main or node_a < node_b)")


def _possible_links(pairs: DataFrame, percent: int, most_different: int) -> DataFrame:
    """``a, b, component_a, component_b, sure`` for pairs that are linked (``sure``) or may be. Two nodes
    that know how they differ from one pivot have an exact overlap; others are told by their sketches."""
    same_pivot = F.coalesce(F.col("pivot_a") == F.col("pivot_b"), F.lit(False))
    # Both have common_a + common_b - n_pivot shingles at least, and one more for each difference from the pivot that they share.
    needed = percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - (F.col("common_a") + F.col("common_b") - F.col("n_pivot_a")) - 1e-6
    linked = (needed <= F.least(F.size("differs_a"), F.size("differs_b"))) & (F.size(F.array_intersect("differs_a", "differs_b")) >= needed)
    possible = _similar(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b"), percent) & (_sketch_distance() <= most_different)
    found = pairs.filter(F.when(same_pivot, linked).otherwise(possible))
    return found.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "component_a", "component_b", same_pivot.alias("sure")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when their sets of distinct ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is the least
    ``doc_id`` reachable over links, and ``kept`` marks that document.

    A null or blank text has no shingles and no links. Documents are told apart by ``doc_id`` and
    ``text_key``, a hash of the text. Of several texts with the least id one is kept, and of a group
    without any id as well; its ``component_id`` is null. Rows with both in common are the same
    document and return one row each. Other columns are ignored.
    """
    band_rows, most_different = limits(percent)
    spark = documents.sparkSession
    ship_package(spark)
    work = new_run_dir(spark, "near-dedup")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("string").alias("text"))
    signs = _kept(texts.mapInArrow(_signatures(shingle_words, band_rows), SIGNATURE), f"{work}/signatures")

    # 1. One node for each distinct set, with its least document; those without an id come last.
    same = ["set_hi", "set_lo", "n_shingles"]
    order = F.struct(F.col("doc_id").isNull().alias("last"), *DOCUMENT)
    first = signs.filter("n_shingles > 0").groupBy(*same).agg(F.min(order).alias("least")).withColumn("node", F.xxhash64(*same))
    picked = first.select(*[F.col(c).alias(f"_{c}") for c in same], "node", F.col("least.doc_id").alias("_id"), F.col("least.text_key").alias("_key"))
    nodes = signs.join(picked, F.expr(" and ".join(f"{c} = _{c}" for c in same)) & (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    rows = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("_last")).filter("head < _last")
    members = _kept(rows.join(shared.drop("_last"), "band").distinct(), f"{work}/members")

    # Full sets of the nodes that share a band with another.
    needed = members.select("node").distinct()
    place = [F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key"]
    held = first.join(needed, "node", "left_semi").select("node", "least.*").select("node", *place)
    sets = texts.select(*place, "text").join(held, ["id", "text_key"]).dropDuplicates(["id", "text_key"]).select("node", "text")
    sets = _kept(sets.mapInArrow(_sets(shingle_words), "node long, shingles array<long>"), f"{work}/sets")

    # 2. Each node against its pivot.
    heads = members.filter("node != head").groupBy("node", "head").agg(F.count(F.lit(1)).alias("_c"))
    pivot = heads.groupBy("node").agg(F.min(F.struct(-F.least("_c", F.lit(3)), "head")).alias("p"))
    tried = _kept(_overlap(pivot.select(F.col("node").alias("a"), F.col("p.head").alias("b")), sets), f"{work}/pivots")
    linked = _similar(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)
    links = tried.filter(linked).select("a", "b")
    groups = _kept(connected_components(links, "a", "b"), f"{work}/groups")

    # 3. Nodes of different groups that still share a band: first against some heads of the band,
    # which unites nearly all that belong together, then those left outside against the rest.
    details = nodes.select("node", F.col("n_shingles").alias("n"), "sketch").dropDuplicates(["node"]).join(needed, "node").join(_at_pivot(tried), "node", "left")
    details = _kept(details, f"{work}/details")
    state = needed.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    for step, pairs_of in enumerate((_with_heads, _with_outsiders)):
        placed = members.select("band", "node").join(state, "node")
        open_bands = placed.groupBy("band").agg(F.min("component").alias("_x"), F.max("component").alias("_y")).filter("_x < _y").select("band")
        placed = _kept(placed.join(open_bands, "band").join(details, "node"), f"{work}/open-{step}")
        if pairs_of is _with_outsiders:
            placed = _kept(_with_usual_pivots(placed, sets), f"{work}/usual")
        cross = _kept(_possible_links(pairs_of(placed), percent, most_different), f"{work}/cross-{step}")
        ends = ["component_a", "component_b"]
        more = _overlap(cross.filter("not sure"), sets).filter(linked).select(*ends).unionByName(cross.filter("sure").select(*ends))
        joined = connected_components(more, *ends).select(F.col("node").alias("component"), F.col("component").alias("_joined"))
        state = _kept(state.join(joined, "component", "left").select("node", F.coalesce("_joined", "component").alias("component")), f"{work}/state-{step}")
    # Back to documents: the least one of every component, by node and then by set.
    heads = first.select("node", "least").join(state, "node").groupBy("component").agg(F.min("least").alias("head"))
    placed = first.join(state.join(heads, "component").select("node", "head"), "node", "left").select(*same, F.coalesce("head", "least").alias("head"))
    out = signs.select(*DOCUMENT, *same).join(placed, same, "left")
    return out.select(*DOCUMENT, "n_shingles", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
                      F.coalesce(order == F.col("head"), F.lit(True)).alias("kept"))
