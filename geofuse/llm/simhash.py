"""Near-duplicates by SimHash.

Fingerprints that differ in few bits are found by embedding them. A fingerprint is cut into segments
and each segment is mapped to its number of set bits. One differing bit moves one of these counts by
one, so the Manhattan distance of two count vectors is at most the number of differing bits. The range
join over that grid is an equality join: two vectors at distance 2 or less have a vector within one step
of both, so every fingerprint visits its own cell and the neighbours, and cells that only one fingerprint
visits drop out. Whatever shares a cell is then verified on the finest grid, with segments of one bit: there
the distance is the exact number of differing bits, and all visitors of a cell are within two bits of
each other. Linking each to the smallest one of the cell keeps every connection without listing pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofuse.llm.components import components
from geofuse.llm.frames import add_from_text, stored

#: Wider segments make fewer cells to visit, but with many fingerprints more of them meet by chance.
SEGMENT_BITS = 3
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half of the shingles' XXH64 have it set.

    Words lie between ASCII white space, with A-Z in lower case. A text with fewer words than a shingle
    has is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = min(shingle, len(words)) - 1
    starts = [0, *(ends[: len(words) - last - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends[last:].tolist(), strict=True)], ">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    if len(octets) < 64:
        ones = BITS_OF_BYTE[octets].sum(axis=0, dtype=np.int64).ravel()
    else:
        ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs with `fingerprint` (long); null texts count as empty and get 0."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([simhash(t.as_buffer().to_pybytes(), shingle) for t in texts], pa.int64())]

    return add_from_text(docs, compute, "fingerprint long", drop=drop)


def _flips() -> Column:
    """Column `fingerprint` and its 64 neighbours at one bit: the cells of the finest grid within one step."""
    value = F.col("fingerprint")
    return F.array(value, *(value.bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(64)))


def _grid(bits: int) -> tuple[Column, list[int]]:
    """The cell of column `fingerprint` for segments of so many bits, as a number, and what steps to it and its neighbours add."""
    places = range(0, 64, bits)
    base = bits + 3  # with a step to either side, a count takes so many values
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << bits) - 1))) + 1 for at in places]
    cell = reduce(add, (c * F.lit(base**k).cast("long") for k, c in enumerate(counts)))
    return cell, [0, *(step * base**k for k in range(len(places)) for step in (1, -1))]


def links(prints: DataFrame) -> DataFrame:
    """(src, dst): links that connect whatever is connected by fingerprints at 2 or fewer differing bits.

    prints: distinct values in column fingerprint.
    """
    cell, steps = _grid(SEGMENT_BITS)
    # Stored, as the optimizer would otherwise compute a fingerprint's cell anew for each of its steps.
    owned = stored(prints.select("fingerprint", cell.alias("own")), "grid-cells")
    stepped = owned.select("fingerprint", "own", F.explode(F.array(*map(F.lit, steps))).alias("step"))
    visits = stepped.select("fingerprint", (F.col("own") + F.col("step")).alias("cell"))
    met = visits.groupBy("cell").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).filter("a <> b")
    near = stored(visits.join(met.select("cell"), "cell", "left_semi").select("fingerprint").distinct(), "near-fingerprints")
    exact = near.select("fingerprint", F.explode(_flips()).alias("cell"))
    least = exact.groupBy("cell").agg(F.min("fingerprint").alias("dst"), F.max("fingerprint").alias("most")).filter("dst <> most")
    return exact.join(least, "cell").filter("fingerprint <> dst").select(F.col("fingerprint").alias("src"), "dst").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, key: str = "doc_id") -> DataFrame:
    """One row for each document: key, fingerprint, component_id (the smallest key it is linked to, itself included).

    Documents are linked if their fingerprints differ in 2 bits or fewer; a chain of links is one
    component. Null keys take part; a component of null keys alone has a null component_id.
    """
    prints = stored(fingerprints(docs.select(key, "text"), shingle, drop=("text",)), "fingerprints")
    least = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("_least")), "distinct-fingerprints")
    groups = components(links(least.select("fingerprint")))
    group = least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("_group", F.coalesce("component", "fingerprint"))
    ids = group.groupBy("_group").agg(F.min("_least").alias("component_id"))
    named = stored(group.join(ids, "_group").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
