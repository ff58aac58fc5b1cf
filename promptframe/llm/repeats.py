"""Passages that repeat anywhere in a corpus, found with an enhanced suffix array.

Sorting every suffix of a large corpus would move each text many times, so the suffix array
is built only where texts part ways.  The windows of a text (all strings of the
wanted length) are grouped by the gram in them with the least hash.  Equal windows have the same
gram at the same place, wherever they stand.  Windows next to each other mostly share
their gram, so they form runs, and a run takes one short row to compare:

- a run whose text occurs elsewhere as a whole repeats as a whole, whatever surrounds it;
- runs with the same gram and different texts may share a part.  Their distinct texts are
  the leaves of suffix arrays, each over a block of grams.

In a block, equal windows begin neighbouring suffixes in sorted order.  All of them but the first in the
corpus go, so each run gives one passage at most, however many texts share it.

A gram with too many different texts for one block is compared window by window instead, by
aggregates that Spark combines before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.batches import map_batches, map_rows, text_of
from promptframe.llm.bitmaps import BitMap
from promptframe.session import materialize

#: Texts are hashed in blocks whose positions fit these bits; longer texts are cut, windows are not.
PLACE_BITS = 18
PIECE_BYTES = 1 << 16
MULTIPLIER = 0x9E3779B97F4A7C15
#: Texts that are copied at once when some of a batch are chosen.
COPIED_ROWS = 500
DIFFERENT = -1
#: Stands for the gram of a window that begins in one text and ends in another.
NOWHERE = -1


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes at each place, put together from hashes of doubling length."""
    part, length, power = data.astype(np.uint64) + np.uint64(1), 1, MULTIPLIER
    whole, done = None, 0
    while True:
        if size & length:
            if whole is None:
                whole = part
            else:  # the part follows what is there already
                n = len(part) - done
                whole = whole[:n] * np.uint64(power) + part[done:]
            done += length
        if done == size:
            break
        part = part[:-length] * np.uint64(power) + part[length:]
        length, power = 2 * length, power * power % (1 << 64)
    whole = (whole ^ whole >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return whole ^ whole >> np.uint64(32)


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Runs:
    """Cuts the windows of texts into runs that share their least gram."""

    def __init__(self, length: int):
        self.length = length
        self.gram = max(1, length // 4)

    def _pieces(self, texts: Iterable[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
        """Blocks of pieces (number of the text, offset, bytes) that hold every window once."""
        block, size = [], 0
        for number, text in enumerate(texts):
            for at in range(0, len(text) - self.length + 1, PIECE_BYTES):
                piece = text[at:at + PIECE_BYTES + self.length - 1]
                if size + len(piece) >= 1 << PLACE_BITS:
                    yield block
                    block, size = [], 0
                block.append((number, at, piece))
                size += len(piece)
        if block:
            yield block

    def __call__(self, texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Number of the text, start, windows less one, gram hash and text hash of all runs, a block at a time."""
        low = np.uint64((1 << PLACE_BITS) - 1)
        for block in self._pieces(texts):
            data = b"".join(piece for *_, piece in block)
            edges = np.cumsum([0] + [len(piece) for *_, piece in block])
            hashes = gram_hashes(np.frombuffer(data, dtype=np.uint8), self.gram)
            placed = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
            anchor = (least_of_each(placed, self.length - self.gram + 1) & low).view(np.int64)
            for edge in edges[1:-1]:
                anchor[edge - self.length + 1:edge] = NOWHERE
            cut = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            first, last = np.r_[0, cut], np.r_[cut, len(anchor)] - 1
            inside = anchor[first] != NOWHERE
            first, last = first[inside], last[inside]
            texts_of = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + self.length).tolist())]
            piece = np.searchsorted(edges, first, "right") - 1
            number, offset = np.array([(n, o) for n, o, _ in block]).T
            yield (number[piece], first - edges[piece] + offset[piece], last - first,
                   hashes[anchor[first]].view(np.int64), np.array(texts_of, dtype=np.uint64).view(np.int64))


def whole_texts(blocks: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of runs, put together where a text goes on in the next block."""
    held: list[tuple[np.ndarray, ...]] = []
    for block in blocks:
        if held and held[-1][0][-1] != block[0][0]:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        held.append(block)
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def run_rows(docs: DataFrame, length: int, grams: BitMap | None = None) -> DataFrame:
    """``doc``, ``gram``, ``run`` (hash of its text) and ``place`` (start and windows in one number) of all runs.

    Of equal runs in a text, only the first has such a row.  With ``grams``, runs are left out whose gram is not in that
    set, and the other equal runs have a row for each passage that they cover.  Its end is in ``until``, missing elsewhere.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grams)

    def start():
        runs = Runs(length)

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            ids, texts = batch.column("doc"), batch.column("text").cast(pa.binary())
            for number, first, more, gram, run in whole_texts(runs(t.as_py() for t in texts)):
                order = np.lexsort((first, run, gram, number))
                new = np.r_[True, np.any([np.diff(x[order]) != 0 for x in (number, gram, run)], axis=0)]
                keep = order[new]
                if shared.value:
                    keep = keep[shared.value.may_hold(gram[keep].view(np.uint64))]
                    again = np.sort(order[~new])
                    end = first[again] + more[again] + length
                    cut = np.flatnonzero((np.diff(number[again]) != 0) | (first[again][1:] > end[:-1])) + 1
                    again, end = again[np.r_[0, cut][:len(again)]], end[np.r_[cut, len(again)][:len(again)] - 1]
                    yield {"doc": ids.take(pa.array(number[again])), "gram": gram[again], "run": run[again],
                           "place": first[again] * length, "until": end}
                yield {"doc": ids.take(pa.array(number[keep])), "gram": gram[keep], "run": run[keep],
                       "place": first[keep] * length + more[keep], "until": pa.nulls(len(keep), pa.int64())}

        return step

    kind = docs.schema["doc"].dataType.simpleString()
    return map_batches(docs, start, f"doc {kind}, gram long, run long, place long, until long")


def sorted_suffixes(contexts: list[bytes], length: int) -> tuple[list[bytes], list[tuple[int, int]]]:
    """All suffixes of at least ``length`` bytes in order, and where each begins (number of the context, offset)."""
    starts = [(c, at) for c, text in enumerate(contexts) for at in range(len(text) - length + 1)]
    suffixes = [contexts[c][at:] for c, at in starts]
    order = sorted(range(len(starts)), key=suffixes.__getitem__)
    return [suffixes[i] for i in order], [starts[i] for i in order]


def maximal_repeats(contexts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal strings of at least ``length`` bytes that occur twice or more in ``contexts``.

    Yields the length of each and all its occurrences (number of the context, offset).  The start of a
    context counts as different from every byte.  Their occurrences can grow with the square of the contexts, so
    this is for looking into a few texts.
    """
    suffixes, starts = sorted_suffixes(contexts, length)
    stack: list[list[int]] = []  # intervals that are still open: common prefix, first member, byte before all members
    for i in range(1, len(starts) + 1):
        common = common_prefix(suffixes[i - 1], suffixes[i], length) if i < len(starts) else 0
        c, at = starts[i - 1]
        begin, before = i - 1, contexts[c][at - 1] if at else DIFFERENT
        while stack and stack[-1][0] > common:
            size, begin, left = stack.pop()
            before = before if left == before else DIFFERENT
            if before == DIFFERENT:
                yield size, starts[begin:i]
        if stack and stack[-1][0] == common:
            stack[-1][2] = before if stack[-1][2] == before else DIFFERENT
        elif common:
            stack.append([common, begin, before])


def common_prefix(a: bytes, b: bytes, length: int) -> int:
    """How many bytes two strings share at their start; 0 if fewer than ``length``."""
    if a[:length] != b[:length]:
        return 0
    low, high = length, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _order(context: tuple) -> tuple:
    """Documents known by several values come in the order of these, missing ones first."""
    doc, at, _ = context
    return (tuple((v is not None, v) for v in doc.values()) if isinstance(doc, dict) else doc, at)


def later_occurrences(contexts: list[tuple], length: int) -> Iterator[tuple]:
    """``doc``, start and end of what each context repeats of an earlier place, from its first such window to its last.

    A context is its document, where it starts there, and its bytes.  It has at most ``length`` windows, as a run does, so
    that its repeated windows touch each other and make one passage.  No window of a document is in two contexts.

    The suffix array is sorted by the first ``length`` bytes only, which is as far as equal windows reach.
    """
    if not contexts:
        return
    contexts = sorted(contexts, key=_order)
    sizes = np.array([len(text) for *_, text in contexts])
    owner = np.repeat(np.arange(len(contexts)), sizes - length + 1)
    starts = np.arange(len(owner)) + owner * (length - 1)
    data = np.frombuffer(b"".join(text for *_, text in contexts), dtype=np.uint8)
    prefixes = np.lib.stride_tricks.sliding_window_view(data, length)[starts].view(f"S{length}").ravel()
    suffixes = np.argsort(prefixes, kind="stable")  # equal ones stay in the order of the corpus
    prefixes = prefixes[suffixes]
    later = np.sort(suffixes[1:][prefixes[1:] == prefixes[:-1]])
    found, low = np.unique(owner[later], return_index=True)
    high = np.r_[low[1:], len(later)][:len(low)] - 1
    begin = (np.cumsum(sizes) - sizes)[found]
    for c, a, b in zip(found.tolist(), (starts[later[low]] - begin).tolist(), (starts[later[high]] - begin).tolist()):
        doc, start, _ = contexts[c]
        yield doc, start + a, start + b + length


def only_in(docs: DataFrame, wanted: BitMap, inside: bool = True) -> DataFrame:
    """``doc`` and ``text`` (as bytes) of the documents that may be in a set, or of all others."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def start():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            for at in range(0, batch.num_rows, COPIED_ROWS):
                part = batch.slice(at, COPIED_ROWS)
                held = shared.value.may_hold(part.column("hash").to_numpy().view(np.uint64))
                chosen = part.filter(pa.array(held == inside))
                yield {"doc": chosen.column("doc"), "text": chosen.column("text")}

        return step

    kind = docs.schema["doc"].dataType.simpleString()
    return map_batches(docs.select("doc", F.col("text").cast("binary").alias("text"), F.xxhash64("doc").alias("hash")),
                       start, f"doc {kind}, text binary")


def slices(docs: DataFrame, wanted: DataFrame, length: int, map_bits: int) -> DataFrame:
    """The text of wanted runs: ``gram``, ``crowded``, ``doc``, ``start`` and ``bytes``."""
    kind = docs.schema["doc"].dataType.simpleString()
    by_doc = wanted.groupBy("doc").agg(F.collect_list(F.struct("gram", "crowded", "place")).alias("runs"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text, runs in rows:
            for run in runs:
                start, more = divmod(run["place"], length)
                yield run["gram"], run["crowded"], doc, start, text[start:start + more + length]

    joined = only_in(docs, BitMap(wanted.select(F.xxhash64("doc")), map_bits)).join(by_doc, "doc")
    return map_rows(joined.select("doc", "text", "runs"), cut,
                    f"gram long, crowded boolean, doc {kind}, start long, bytes binary")


def compare_in_blocks(contexts: DataFrame, length: int, block_rows: int) -> DataFrame:
    """Later occurrences in runs with the same gram, by suffix arrays over blocks of whole grams.

    ``contexts`` must not come from a join on the gram: Spark would take the rows as dealt by gram already, and
    may still change that join to one that leaves them where they are.
    """
    kind = contexts.schema["doc"].dataType.simpleString()

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        block: list[tuple] = []
        for _, own in groupby(rows, key=itemgetter(0)):
            more = [row[1:] for row in own]
            if len(block) + len(more) > block_rows:
                yield from later_occurrences(block, length)
                block = []
            block += more
        yield from later_occurrences(block, length)

    return map_rows(contexts.repartition("gram").sortWithinPartitions("gram"), compare, f"doc {kind}, start long, end long")


def compare_windows(contexts: DataFrame, length: int) -> DataFrame:
    """Later occurrences in runs of any number, window by window."""
    kind = contexts.schema["doc"].dataType.simpleString()

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, doc, start, text in rows:
            for at in range(len(text) - length + 1):
                yield xxhash.xxh3_128_digest(text[at:at + length]), doc, start + at

    windows = map_rows(contexts, cut, f"window binary, doc {kind}, start long")
    spot = F.struct("doc", "start")
    first = windows.groupBy("window").agg(F.min(spot).alias("first"), F.max(spot).alias("last")).where("first <> last")
    return windows.join(first, "window").where(spot > F.col("first")).select("doc", "start", (F.col("start") + length).alias("end"))


def later_runs(docs: DataFrame, length: int, block_rows: int, map_bits: int) -> DataFrame:
    """``doc``, ``start`` and ``end`` of passages that also start earlier."""
    grams = materialize(run_rows(docs, length).groupBy("gram").agg(F.min("run").alias("low"), F.max("run").alias("high"), F.min("doc").alias("first"),
        F.count("*").alias("n")).where("n > 1").select("gram", "first", F.expr("low = high").alias("alike")))
    rows = run_rows(docs, length, BitMap(grams.select("gram"), map_bits))
    known = materialize(rows.join(grams, "gram", "left").where("until is not null or not alike or doc > first").drop("first"))
    several = known.where("until is null and not alike").drop("alike")
    marked = several.join(several.groupBy("gram", "run").agg(F.min("doc").alias("first")), ["gram", "run"])
    chosen = materialize(marked.where("doc = first").select("doc", "gram", "place"))
    crowded = materialize(chosen.groupBy("gram").count().where(F.col("count") > block_rows).select("gram", F.lit(True).alias("crowded")))
    whole = known.where("until is not null or alike").select("doc", "place", "until").union(
        marked.where("doc > first").select("doc", "place", "until"))
    found = whole.select("doc", F.expr(f"place div {length}").alias("start"),
                         F.expr(f"coalesce(until, place div {length} + place % {length} + {length})").alias("end"))
    if crowded.isEmpty():
        contexts = slices(docs, chosen.withColumn("crowded", F.lit(False)), length, map_bits)
    else:
        chosen = chosen.join(crowded, "gram", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        contexts = materialize(slices(docs, chosen, length, map_bits))
        found = found.union(compare_windows(contexts.where("crowded").drop("crowded"), length))
    return found.union(compare_in_blocks(contexts.where("not crowded").drop("crowded"), length, block_rows))


def _keep(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """What spans leave of ``size`` bytes."""
    left, at = [], 0
    for start, end in sorted(spans):
        if start > at:
            left.append((at, start))
        at = max(at, end)
    return left + [(at, size)] * (at < size)


def remove_repeats(docs: DataFrame, length: int = 100, block_rows: int = 4_000, map_bits: int = 1 << 27) -> DataFrame:
    """What is left of each text without passages of ``length`` or more bytes that start earlier too.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one; occurrences may
    overlap, and all are judged on the texts as they are given.  Texts are bytes in UTF-8, a missing
    one is empty.  Returns for every row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` and ``kept``, the bytes that stay, which may cut a character in two.

    Rows with the same id and text count as one document, and with the same id and different texts
    come in the order of the texts' digests.  Missing ids come first.  An empty table gives an empty result.

    ``map_bits``, a power of two, is the size of bit maps that spare tasks from sending what can't repeat.
    It should exceed the number of repeated grams, about one for 40 bytes, several times; the result doesn't depend on it.
    """
    texts = docs.select(F.col("doc_id").alias("doc"), text_of().alias("text"))
    if not texts.groupBy("doc").count().where("count > 1 or doc is null").isEmpty():
        texts = texts.select(F.struct("doc", F.sha2("text", 256).alias("digest")).alias("doc"), "text")
    kind = texts.schema["doc"].dataType.simpleString()
    found = later_runs(texts.distinct() if kind.startswith("struct") else texts, length, block_rows, map_bits)
    spans = materialize(found.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    marked = BitMap(spans.select(F.xxhash64("doc")), map_bits)

    def remove(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text, found in rows:
            left = _keep([(span["start"], span["end"]) for span in found or ()], len(text))
            kept = b"".join(text[a:b] for a, b in left)
            gaps = len(left) + 1 - (bool(left) and left[0][0] == 0) - (bool(left) and left[-1][1] == len(text))
            yield doc, len(text), len(text) - len(kept), gaps if text else 0, hashlib.sha256(kept).hexdigest(), kept

    # Only texts with something to remove travel to it; all others are done where they are read.
    whole = only_in(texts, marked, inside=False).select("doc", "text", F.lit(None))
    out = map_rows(only_in(texts, marked).join(spans, "doc", "left").select("doc", "text", "spans").union(whole), remove,
                   f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary", most=200)
    return out.select((F.col("doc.doc") if kind.startswith("struct") else F.col("doc")).alias("doc_id"), *out.columns[1:])
