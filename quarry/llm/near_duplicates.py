"""Near-duplicate detection: SimHash fingerprints searched with vantage-point trees.

Each text becomes a 64-bit fingerprint; texts that share most of their word
shingles have fingerprints that differ in few bits.  Two fingerprints within
``distance`` bits are linked, and linked texts form groups.

The search is exact.  A fingerprint is cut into more parts than the distance
allows to differ, so linked fingerprints agree wholly on some of the parts.
Rows that agree on a choice of parts form a shard.  Inside a shard a
vantage-point tree splits fingerprints by their Hamming distance to a vantage
point.  The triangle inequality says which branches can hold a partner, and
fingerprints near a boundary stand in both branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.llm.components import connected_components

BITS = 64
SEED = 42
# Fingerprints that are compared with each other directly rather than split further.
LEAF = 256
# More parts are made to agree while shards would hold more fingerprints than this on average.
SHARD_ROWS = 20_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text, as an unsigned number.

    A-Z are lower-cased, words stand between white space, and every run of
    ``shingle_words`` words counts as often as it occurs.  A bit is set if it is
    set in over half of the shingles' XXH64 values.  A text with fewer words is
    one shingle, and one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), 1 << 14):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at : at + (1 << 14)]]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``id, fingerprint, component_id`` for every row: the fingerprint as
    16 hex digits, and the smallest id that links within ``distance`` bits
    reach, the row's own included.  Texts without words (null, empty, white
    space) share fingerprint 0 and are linked like any other.  Rows repeated
    with the same id are returned as often as they occur.  Ids must not be null.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Equal fingerprints are one point of the search, named by its smallest id.
    points = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("point")), "fingerprint_points")
    groups = connected_components(fingerprint_links(points, distance))
    named = points.join(groups, F.col("point") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "point").alias("component_id")
    )
    return prints.join(saved(named, "fingerprint_groups"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_links(points: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join exactly the points connected by steps of at most ``distance`` bits.

    ``points`` holds ``fingerprint, point`` with no fingerprint twice.  Of each
    shard a spanning forest is returned, not all pairs, so a large group of
    near copies yields one link per member and shard.
    """
    masks = _part_choices(points.count(), distance)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), _masked("fingerprint", m).alias("part")) for i, m in enumerate(masks)])
    shards = points.select("fingerprint", "point", F.explode(keys).alias("shard")).select("shard.*", "fingerprint", "point")
    ordered = shards.repartition("choice", "part").sortWithinPartitions("choice", "part")
    kind = points.schema["point"].dataType.simpleString()
    return ordered.mapInArrow(lambda batches: _shard_links(batches, distance), f"a {kind}, b {kind}")


def _masked(column: str, mask: int) -> Column:
    return F.col(column).bitwiseAND(F.lit(int(np.uint64(mask).view(np.int64))))


def _part_choices(points: int, distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``distance`` agree on at least one.

    With ``distance + k`` parts, k of them always agree.  A larger k makes more
    copies of each point but far smaller shards, so k follows the number of points.
    """
    agree = 1
    while points >> (BITS * agree // (distance + agree)) > SHARD_ROWS and comb(distance + agree + 1, agree + 1) <= 100:
        agree += 1
    parts = distance + agree
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, agree)]


def _shard_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links of each shard, whose rows come one after another but may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        choice, part = (np.asarray(batch.column(i)) for i in (0, 1))
        if held and (held[-1].column(0)[-1].as_py(), held[-1].column(1)[-1].as_py()) != (choice[0], part[0]):
            yield from _links_of(held, distance)
            held = []
        cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (part[1:] != part[:-1])) + 1
        if len(cuts):
            yield from _links_of([*held, batch.slice(0, int(cuts[-1]))], distance)
            held = []
        held.append(batch.slice(int(cuts[-1]) if len(cuts) else 0))
    if held:
        yield from _links_of(held, distance)


def _links_of(batches: list[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).combine_chunks()
    choice, part, prints = (rows.column(i).to_numpy() for i in (0, 1, 2))
    cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (part[1:] != part[:-1])) + 1
    found = [np.empty((0, 2), dtype=np.int64)]
    for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(prints)]):
        if hi - lo > 1:
            found += [pairs + lo for pairs in tree_links(prints[lo:hi].view(np.uint64), distance)]
    ends = np.concatenate(found)
    if len(ends):
        names = rows.column(3).combine_chunks()
        yield pa.RecordBatch.from_arrays([names.take(pa.array(ends[:, 0])), names.take(pa.array(ends[:, 1]))], names=["a", "b"])


def tree_links(prints: np.ndarray, distance: int, leaf: int = LEAF) -> Iterator[np.ndarray]:
    """Position pairs that connect all fingerprints within ``distance`` bits of each other.

    A node's vantage point is its first fingerprint.  The inner branch reaches
    ``distance`` beyond the splitting radius, so two linked fingerprints always
    stand together in one branch.  Where that overlap leaves a branch almost as
    large as its node, as in a tight group of near copies, the node is searched
    directly.
    """
    nodes = [np.arange(len(prints))]
    while nodes:
        node = nodes.pop()
        if len(node) > leaf:
            away = np.bitwise_count(prints[node] ^ prints[node[0]]).astype(np.int64)
            radius = int(np.median(away))
            inner, outer = node[away <= radius + distance], node[away > radius]
            if max(len(inner), len(outer)) <= 0.9 * len(node):
                nodes += [inner, outer]
                continue
        yield from _spanning_links(prints, node, distance)


def _spanning_links(prints: np.ndarray, node: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Breadth-first search: each fingerprint reached leaves the set that later ones are compared with."""
    if len(node) <= LEAF:
        own = prints[node]
        partners = (np.bitwise_count(own[:, None] ^ own[None, :]) <= distance).sum(axis=1) > 1
        node = node[partners]
    while len(node) > 1:
        reached, node = [node[0]], node[1:]
        start = reached[0]
        while reached and len(node):
            near = np.bitwise_count(prints[node] ^ prints[reached.pop()]) <= distance
            if near.any():
                new, node = node[near], node[~near]
                yield np.stack([np.full(len(new), start), new], axis=1)
                reached += new.tolist()
