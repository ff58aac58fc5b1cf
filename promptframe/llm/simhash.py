"""Near duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint has a bit set when over half of the text's word shingles have that bit
set in their hash.  To find all pairs within ``max_bits`` differing bits, the 64 bits
are cut into blocks.  Two fingerprints that differ in at most ``max_bits`` bits agree
on all but as many blocks, so every close pair meets in the bucket of some choice of
agreeing blocks, where the distance is checked.  Equal fingerprints are one row in all
of this, however many documents have them.

Within a bucket only enough links are made to hold its groups together, at most one for
each member.  A bucket with too many members for comparing them is linked in another way:
each member visits every value within half the distance, and members that meet at one
are close.  That takes work in proportion to the members and misses nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.batches import map_batches, pack, text_of
from promptframe.operators.components import components
from promptframe.session import materialize

BITS = 64
HASH_SEED = 42
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text in UTF-8: ASCII letters in lower case, words parted by ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle + 1))
    ones, at = np.zeros(BITS, dtype=np.int64), 0
    while at < len(starts):
        part = starts[at:at + COUNTED_AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED) for i in part], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        at += COUNTED_AT_ONCE
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def signed(value: int) -> int:
    """A 64-bit value as Spark's bigint holds it."""
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the fingerprint of every row, as a bigint with the same bits."""

    def start():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield {"doc_id": batch.column("doc_id"), "print": [signed(fingerprint(t, shingle)) for t in texts]}

        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), start, f"doc_id {kind}, print long")


def block_masks(max_bits: int, rows: int) -> list[int]:
    """Bit masks of all choices of agreeing blocks.

    More blocks give longer keys, so fewer chance meetings, at the price of more keys for
    each fingerprint.  The fewest blocks are taken whose keys can tell ``rows`` values apart.
    """
    wanted = min(BITS - 8, math.log2(max(rows, 2)) + 2)
    blocks = next((b for b in range(max_bits + 1, BITS) if BITS // b * (b - max_bits) >= wanted or b >= max_bits + 5), BITS)
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    block = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - max_bits)]


def spanning_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members within ``max_bits`` of each other, one fewer than each group has members."""
    left = members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            close = np.bitwise_count((left ^ node).view(np.uint64)) <= max_bits
            if close.any():
                found = left[close]
                yield from ((int(node), int(x)) for x in found)
                reached.extend(found)
                left = left[~close]


def compare_within(buckets: DataFrame, max_bits: int) -> DataFrame:
    """Links inside each bucket, with the rows of a bucket next to each other in one task."""

    def start():
        held: list[np.ndarray] = []

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            prints = batch.column("print").to_numpy()
            last = batch.column("last").to_numpy(zero_copy_only=False)
            links: list[tuple[int, int]] = []
            begin = 0
            for end in np.flatnonzero(last) + 1:
                members = np.concatenate([*held, prints[begin:end]]) if held else prints[begin:end]
                held.clear()
                if len(members) > 1:
                    links.extend(spanning_links(members, max_bits))
                begin = end
            if begin < len(prints):
                held.append(prints[begin:].copy())
            yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

        return step

    of = Window.partitionBy("mask", "key").orderBy("print")
    marked = buckets.select("print", F.lead("print").over(of).isNull().alias("last"))
    return map_batches(marked, start, "a long, b long")


def meet_halfway(buckets: DataFrame, max_bits: int) -> DataFrame:
    """Links inside buckets of any size: members that share a value within half the distance.

    No two members are the same, so at most as many can meet at a value as lie within half
    the distance of it.
    """
    half = max_bits // 2
    flips = [signed(sum(1 << i for i in chosen)) for n in range(half + 1) for chosen in combinations(range(BITS), n)]
    table = buckets.sparkSession.createDataFrame([(f,) for f in flips], "flip long")
    distinct = buckets.select("print").distinct()
    # The flips are fixed by the distance, so this multiplies the rows by a constant.
    visits = distinct.join(F.broadcast(table), F.lit(True)).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("place"))
    low = F.min("print").over(Window.partitionBy("place"))
    return visits.select(F.col("print").alias("a"), low.alias("b")).where("a <> b").distinct()


def close_links(prints: DataFrame, max_bits: int, rows: int, most_compared: int = 50_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits of each other."""
    masks = F.array(*[F.lit(signed(m)) for m in block_masks(max_bits, rows)])
    keyed = prints.select("print", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("print").bitwiseAND(F.col("bits")).alias("key"), "print")
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keyed.join(sizes, ["mask", "key"]))
    links = compare_within(shared.where(F.col("size") <= most_compared), max_bits)
    large = shared.where(F.col("size") > most_compared)
    return links if large.isEmpty() else links.union(meet_halfway(large, max_bits))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, most_compared: int = 50_000) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns for every row ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached.  Texts with fewer words than a
    shingle count as one shingle; texts without words, missing ones too, have
    fingerprint zero and are linked like any other.  Repeated rows stay and share their
    group.  An empty table gives an empty result.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: large buckets are linked by values at half the distance")
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    links = close_links(distinct.select("print"), max_bits, distinct.count(), most_compared)
    roots = components(links)
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(smallest, "root").select("print", "component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with its own columns.

    Rows may share an id or have none: a document is known by its id and the digest of its text, so
    every group keeps one.  Ids come before missing ones, and the smallest digest decides among equals.
    """
    digest = F.sha2(text_of(), 256)
    known = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), digest.alias("digest"))
    stay = near_duplicates(docs.select(known.alias("doc_id"), "text"), shingle, max_bits).select(
        F.col("component_id.id").alias("stay_id"), F.col("component_id.digest").alias("stay_digest")).distinct()
    rows = docs.select(pack(docs).alias("doc"), F.col("doc_id").alias("own_id"), digest.alias("digest"))
    found = rows.join(stay, F.col("own_id").eqNullSafe(F.col("stay_id")) & (F.col("digest") == F.col("stay_digest")),
                      "left_semi")
    return found.groupBy("own_id", "digest").agg(F.first("doc").alias("doc")).select("doc.*")
