"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints are cut into eight-bit pieces. Two that differ in at most ``radius``
bits agree on all but ``radius`` pieces, so for some choice of ignored pieces
they meet in one bucket. A bucket's members can differ in the ignored bits only,
which bounds its size, whatever the data. Inside a bucket the bits are stored
as vertical planes and compared with carry-save counters.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.components import connected_components
from pitchlake.llm.tables import stored
from pitchlake.llm.words import utf8

SEED = 42
_CHUNK = 1 << 16  # shingles hashed at a time


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(line))
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for k in range(0, len(starts), _CHUNK):
        found = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[k : k + _CHUNK], ends[k : k + _CHUNK])])
        ones += np.unpackbits(np.frombuffer(found, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64 majority bits of a text's word-shingle hashes, as a long.

    Shingles are ``shingle`` lower-cased words joined by spaces, counted as often as they occur; a
    shorter text is one shingle, and a text without words (or NULL) has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t or b"", shingle) for t in utf8(texts)], pa.int64())

    return simhash(text)


def _add(a: int, b: int, c: int) -> tuple[int, int]:
    """Carry-save step: add three bit vectors into a sum and a carry vector."""
    both = a ^ b
    return both ^ c, a & b | both & c


def _near(planes: list[int], value: int, everyone: int, radius: int) -> int:
    """Which members of a bucket are within ``radius`` bits of a value, as a bit vector.

    ``counter[k]`` holds bit k of every member's distance so far. The scan ends as soon as all exceed the radius.
    """
    counter = [0] * (radius.bit_length() + 1)
    far = 0
    for bit in range(0, len(planes), 2):
        d1 = planes[bit] ^ (everyone if value >> bit & 1 else 0)
        d2 = planes[bit + 1] ^ (everyone if value >> bit + 1 & 1 else 0) if bit + 1 < len(planes) else 0
        counter[0], carry = _add(counter[0], d1, d2)
        for k in range(1, len(counter)):
            counter[k], carry = _add(counter[k], carry, 0)
        far |= carry
        over, equal = 0, everyone
        for k in reversed(range(len(counter))):  # compare the counters with the radius, highest bit first
            if radius >> k & 1:
                equal &= counter[k]
            else:
                over |= equal & counter[k]
                equal &= ~counter[k]
        far |= over
        if far == everyone:
            return 0
    return everyone & ~far


def _linked(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join a bucket's members as all its near pairs would: each member once, to its group's first."""
    members = np.unique(members)
    bits = np.unpackbits(members.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1]
    differing = np.flatnonzero((bits != bits[0]).any(axis=0))
    planes = [int.from_bytes(np.packbits(bits[:, b], bitorder="little").tobytes(), "little") for b in differing]
    values = (bits[:, differing].astype(np.int64) << np.arange(len(differing))).sum(axis=1).tolist()
    everyone = (1 << len(members)) - 1
    left, links, ids = everyone, [], members.view(np.int64).tolist()
    while left:
        root = (left & -left).bit_length() - 1
        left &= left - 1
        queue = [root]
        while queue and left:
            found = _near(planes, values[queue.pop()], everyone, radius) & left
            left &= ~found
            while found:
                at = (found & -found).bit_length() - 1
                found &= found - 1
                queue.append(at)
                links.append((ids[root], ids[at]))
    return links


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``) that connect all pairs within ``radius``.

    Every pair within the radius ends up connected; links that add nothing are left out, so a dense
    group of n fingerprints gives about n links and not all its pairs.
    """
    pieces = [0xFF << 8 * k for k in range(8)]
    masks = [~sum(ignored) & (1 << 64) - 1 for ignored in combinations(pieces, radius)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(buckets: pa.Array) -> pa.Array:
        return pa.array([[{"a": a, "b": b} for a, b in _linked(np.array(x, np.int64).view(np.uint64), radius)]
                         for x in buckets.to_pylist()], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("rest"))
                     for k, m in enumerate(masks)])
    buckets = (fingerprints.select("fingerprint", F.explode(keys).alias("key"))
               .groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    return buckets.select(F.explode(links("members")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          radius: int = 2) -> DataFrame:
    """Per document: ``doc_id, fingerprint`` (long) and ``component_id``, the smallest id of its group.

    Documents are linked when their fingerprints differ in at most ``radius`` (0 to 4) bits; groups are what links
    connect. Repeated rows stay repeated. A NULL id never names a group that has another one.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")),
                    "simhash-prints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(near_links(first, radius), "simhash-links")
    member = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    names = member.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = member.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
