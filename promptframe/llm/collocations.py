"""Phrases that occur far more often than their parts would by chance.

Frequent phrases are mined in shards.  A phrase with ``least`` occurrences in all has at
least its share of them in some shard, so every shard keeps what reaches that lower
support, and the union of these phrases misses none.  A shard is a part of the corpus
that Spark counts in many tasks, and phrases are hashed numbers there.  What the shards
keep goes into a bit map of fixed size, which decides which three-word phrases are worth
counting and, in a last pass, which phrases are counted exactly, by their words.
A hash or bit that two phrases share only adds phrases to that last pass.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.batches import map_batches, text_of
from promptframe.llm.bitmaps import BitMap
from promptframe.session import materialize

#: Characters that end a piece of text, written as line breaks, and the tab as a space.
BREAKS = bytes.maketrans(b".,;:!?\x0B\x0C\r\t", b"\n\n\n\n\n\n\n\n\n ")
SEPARATOR = re.compile(rb"[ \t\n.,;:!?\x0B\x0C\r]")
LONGEST = 3
#: Words in a block: few enough for three word numbers to fit 63 bits together.
BLOCK_WORDS = 1_400_000
PART_BYTES = 1 << 20


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """Words in lower case, and a line break where a piece ends; long texts come in parts."""
    at = 0
    while at < len(text):
        cut = SEPARATOR.search(text, at + PART_BYTES)
        end = cut.start() if cut else len(text)
        part = text[at:end] if at or cut else text
        yield list(filter(None, part.lower().translate(BREAKS).replace(b"\n", b" \n ").split(b" ")))
        at = end


class Block:
    """Numbered words in their order.  Zero ends a piece; the first ``lead`` were counted before."""

    def __init__(self, lead: Iterable[bytes] = ()):
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[b"\n"]
        self.parts: list[np.ndarray] = []
        self.size = 0
        self.add(lead := list(lead))
        self.lead = len(lead)

    def add(self, words: list[bytes]) -> None:
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words)))
        self.size += len(words)

    def close(self) -> Block:
        self.row = np.concatenate(self.parts)
        self.words = list(self.numbers)
        return self

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct phrases of ``size`` words, a column of numbers for each word, and how often each occurs."""
        first = max(self.lead - size + 1, 0)
        columns = [self.row[first + i:len(self.row) - size + 1 + i] for i in range(size)]
        inside = np.logical_and.reduce([c > 0 for c in columns])
        key = np.zeros(int(inside.sum()), dtype=np.int64)
        for c in columns:
            key = key * len(self.words) + c[inside]
        key, times = np.unique(key, return_counts=True)
        out = np.empty((size, len(key)), dtype=np.int64)
        for i in reversed(range(size)):
            key, out[i] = np.divmod(key, len(self.words))
        return out, times


def blocks(texts: Iterable[bytes]) -> Iterator[Block]:
    """The words of all texts in blocks of bounded size."""
    block = Block()
    for text in texts:
        for words in words_of(text):
            block.add(words)
            if block.size >= BLOCK_WORDS:
                yield block.close()
                block = Block(block.words[i] for i in block.row[-(LONGEST - 1):])
        block.add([b"\n"])
    yield block.close()


def phrase_hashes(hashes: np.ndarray, phrases: np.ndarray, lang: int) -> np.ndarray:
    """A 64-bit hash of each phrase in its language, from the hashes of its words."""
    out = np.full(phrases.shape[1], lang, dtype=np.uint64)
    for column in phrases:
        out = (out ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def may_be_frequent(maps: list[BitMap], word_hashes: np.ndarray, phrases: np.ndarray, lang: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each phrase, and whether all that is known so far lets it be frequent.

    ``maps`` has the frequent phrases of two words, of three, and so on, as far as they are known.
    """
    size = len(phrases)
    hashes = phrase_hashes(word_hashes, phrases, lang)
    wanted = np.ones(len(hashes), dtype=bool)
    for i in range(size - 1 if size > 2 else 0):
        wanted &= maps[0].may_hold(phrase_hashes(word_hashes, phrases[i:i + 2], lang))
    if size - 2 < len(maps):
        wanted &= maps[size - 2].may_hold(hashes)
    return hashes, wanted


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Block, np.ndarray, int]]:
    """Blocks of a batch's texts, one language after the other, with the hashes of the words and of the language."""
    langs = batch.column("lang").to_pylist()
    texts = batch.column("text").cast(pa.binary())
    for lang in dict.fromkeys(langs):
        for block in blocks(texts[i].as_py() for i, own in enumerate(langs) if own == lang):
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, block.words), dtype=np.uint64, count=len(block.words))
            yield lang, block, hashes, xxhash.xxh3_64_intdigest(lang)


def mine_shards(docs: DataFrame, size: int, known: list[BitMap], least: int, shards: int) -> DataFrame:
    """Hashes ``key`` of all phrases of ``size`` words that are frequent in a shard."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def start() -> Callable[[pa.RecordBatch], Iterator[dict]]:
        shard = TaskContext.get().partitionId() % shards

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            for lang, block, word_hashes, lang_hash in _by_language(batch):
                phrases, times = block.phrases(size)
                hashes, wanted = may_be_frequent(shared.value, word_hashes, phrases, lang_hash)
                # The lowest two bits name the shard, so one number is the whole key.
                keys = hashes[wanted] & ~np.uint64(3) | np.uint64(shard)
                yield {"key": keys.view(np.int64), "times": times[wanted]}

        return step

    local = map_batches(docs, start, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    return local.where(F.col("times") >= -(-least // shards)).select("key")


def count_exactly(docs: DataFrame, known: list[BitMap]) -> DataFrame:
    """Occurrences ``f`` of each word and each phrase that may be frequent; size 0 has all words of a language."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def start() -> Callable[[pa.RecordBatch], Iterator[dict]]:
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            for lang, block, word_hashes, lang_hash in _by_language(batch):
                for size in range(1, LONGEST + 1):
                    phrases, times = block.phrases(size)
                    if size == 1:
                        yield {"lang": [lang], "size": [0], "phrase": [""], "f": [int(times.sum())]}
                    else:
                        wanted = may_be_frequent(shared.value, word_hashes, phrases, lang_hash)[1]
                        phrases, times = phrases[:, wanted], times[wanted]
                    words = [[block.words[i] for i in column.tolist()] for column in phrases]
                    yield {"lang": [lang] * len(times), "size": np.full(len(times), size, dtype=np.int32),
                           "phrase": pa.array(map(b" ".join, zip(*words)), pa.binary()).cast(pa.string()), "f": times}

        return step

    return map_batches(docs, start, "lang string, size int, phrase string, f long").groupBy(
        "lang", "size", "phrase").agg(F.sum("f").alias("f"))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(15,0)")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, most: int = 2000, shards: int = 4,
                 filter_bits: int = 1 << 27) -> DataFrame:
    """The ``most`` strongest collocations of two and three words in each language.

    Takes ``text`` and ``lang`` (missing: ``und``).  ASCII letters count in lower case, words are
    parted by spaces and tabs, and no phrase reaches over punctuation or a line break.  A phrase needs
    ``least`` occurrences ``a``.  Each cut into two parts with ``l`` and ``r`` occurrences scores
    a million times a*a / (l*r), rounded down; the lowest counts.  A phrase is dropped when a longer
    frequent one that holds it has ``covered_percent`` of its occurrences or more.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; ties go to more occurrences, then to the smaller phrase.  Missing and empty texts have
    no words, repeated rows count each time, and an empty table gives an empty result.

    ``shards`` is at most 4.  ``filter_bits``, a power of two, is the size of the bit map that goes to
    every task.  For good speed it should exceed the number of frequent phrases several times; the
    result doesn't depend on it.
    """
    if not 1 <= shards <= 4:
        raise ValueError("shards must be 1 to 4")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_of().alias("text"))
    known: list[BitMap] = []
    for size in range(2, LONGEST + 1):
        known.append(BitMap(mine_shards(texts, size, known, least, shards), filter_bits))
    counts = materialize(count_exactly(texts, known).where((F.col("f") >= least) | (F.col("size") == 0)))

    frequent = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("w", 1, k), " ").alias("left"),
        F.array_join(F.slice("w", k + 1, F.col("size") - k), " ").alias("right")))
    parts = counts.where("size > 0")
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = frequent.select("lang", "phrase", "a", F.inline(cuts)).join(left, ["lang", "left"]).join(
        right, ["lang", "right"]).withColumns({"square": _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"),
                                               "product": _exact("l") * _exact("r")})
    lowest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("square div product").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice("w", i, n), " "))))
    covers = frequent.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("covered"))
    left_over = lowest.join(covers, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("covered") < covered_percent * F.col("a"), F.lit(True)))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left_over.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
