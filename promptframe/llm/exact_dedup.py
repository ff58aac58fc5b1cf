"""Exact duplicates, found by fingerprints that are put together from the hashes of chunks.

A text's UTF-8 bytes are cut into chunks of equal size.  Each chunk is hashed as a
polynomial, all chunks of a text at once, and the hashes are combined by shifting
each by the length that follows it, so the fingerprint of a text of any size needs only
its chunks.  Texts with equal fingerprints are then compared chunk by chunk: for each
fingerprint and chunk number, the smallest and the largest chunk must be the same bytes.
Both are plain aggregates that Spark combines before it shuffles, so a group holding a
third of all rows reaches no task as a whole.  Texts that share a fingerprint but
differ are told apart by their SHA-256 digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.batches import map_batches, pack, text_of
from promptframe.session import materialize

CHUNK_BYTES = 8192
PIECE_CHUNKS = 128
#: Prime moduli below 2**31, so that sums over a chunk fit 64 bits, and the bases of the polynomials.
MODULI = (2147483647, 2147483629)
BASES = (911382323, 972663749)
KEYS = ["hash_a", "hash_b"]


class Fingerprinter:
    """Polynomial fingerprints of byte strings."""

    def __init__(self, chunk: int = CHUNK_BYTES):
        self.chunk = chunk
        self.powers = []
        for p, base in zip(MODULI, BASES):
            row = [1]
            for _ in range(chunk - 1):
                row.append(row[-1] * base % p)
            self.powers.append(np.array(row[::-1], dtype=np.uint64))

    def chunk_hashes(self, data: bytes) -> list[np.ndarray]:
        """One array for each modulus, with the hash of each chunk; the first chunk may be shorter."""
        lead = -len(data) % self.chunk
        padded = np.zeros(lead + len(data), dtype=np.uint64)
        # Bytes count from 1, so that leading zero bytes aren't lost.
        padded[lead:] = np.frombuffer(data, dtype=np.uint8)
        padded[lead:] += 1
        rows = padded.reshape(-1, self.chunk)
        return [(rows @ powers) % p for powers, p in zip(self.powers, MODULI)]

    def combine(self, parts: list[tuple[int, int]], which: int) -> int:
        """The hash of joined pieces, given each piece's hash and its length in bytes."""
        total = 0
        for value, length in parts:
            total = (total * pow(BASES[which], length, MODULI[which]) + value) % MODULI[which]
        return total

    def __call__(self, data: bytes) -> tuple[int, int]:
        """Both fingerprints, worked out a piece of some chunks at a time to bound memory."""
        piece = PIECE_CHUNKS * self.chunk
        parts: tuple[list, list] = ([(0, 0)], [(0, 0)])
        for at in range(0, len(data), piece):
            block = data[at:at + piece]
            for k, row in enumerate(self.chunk_hashes(block)):
                parts[k].append((self.combine([(int(v), self.chunk) for v in row], k), len(block)))
        return self.combine(parts[0], 0), self.combine(parts[1], 1)


def _bytes_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, both hashes, the length in bytes and the SHA-256 digest of each text."""

    def start():
        of = Fingerprinter()

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            texts = _bytes_of(batch, "text")
            found = [of(t) for t in texts]
            yield {"doc_id": batch.column("doc_id"), "hash_a": [a for a, _ in found], "hash_b": [b for _, b in found],
                   "n_bytes": [len(t) for t in texts], "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts]}

        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), start,
                       f"doc_id {kind}, hash_a long, hash_b long, n_bytes long, text_sha256 string")


def chunks(docs: DataFrame) -> DataFrame:
    """The chunks of each text under its fingerprint; an empty text has one empty chunk."""

    def start():
        of = Fingerprinter()

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            ids = batch.column("doc_id").to_pylist()
            out: dict[str, list] = {k: [] for k in ("hash_a", "hash_b", "n_bytes", "part", "bytes", "doc_id")}
            for doc_id, text in zip(ids, _bytes_of(batch, "text")):
                a, b = of(text)
                for part, at in enumerate(range(0, max(1, len(text)), of.chunk)):
                    for name, value in zip(out, (a, b, len(text), part, text[at:at + of.chunk], doc_id)):
                        out[name].append(value)
            yield out

        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), start,
                       f"hash_a long, hash_b long, n_bytes long, part int, bytes binary, doc_id {kind}")


def groups(docs: DataFrame) -> DataFrame:
    """For each fingerprint: the largest ``doc_id``, how many rows, and whether all texts are the same."""
    compared = chunks(docs).groupBy(*KEYS, "part").agg(
        F.max("n_bytes").alias("n_bytes"), (F.min("bytes") == F.max("bytes")).alias("same"),
        (F.min("n_bytes") == F.max("n_bytes")).alias("as_long"),
        F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    first = F.col("part") == 0
    return compared.groupBy(*KEYS).agg(
        F.max("n_bytes").alias("n_bytes"), F.every(F.col("same") & F.col("as_long")).alias("same"),
        F.max(F.when(first, F.col("keep_id"))).alias("keep_id"), F.max(F.when(first, F.col("size"))).alias("group_size"))


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Of equal texts, which document stays.

    Returns for every row ``doc_id``, ``keep_id`` (the largest id of its group),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal when they are
    identical as they stand; a missing text counts as empty.  Rows that repeat an id with
    the same text are all marked as kept when that id stays; ``drop_duplicates`` leaves
    one of them.  An empty table gives an empty result.
    """
    known = materialize(groups(docs))  # a small table, read three times below
    prints = fingerprints(docs)
    # The length is a further join key: it makes Spark deal out both sides for this join, so that
    # it may split a fingerprint with very many rows over several tasks.
    clean = known.where("same").select(*KEYS, "n_bytes", "keep_id", "group_size")
    sure = prints.join(clean, [*KEYS, "n_bytes"])
    mixed = prints.join(known.where("not same").select(*KEYS), KEYS, "left_semi")
    by_digest = mixed.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    every = sure.select(*columns).union(mixed.join(by_digest, "text_sha256").select(*columns))
    return every.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts, with their own columns.

    Decisions are joined to the rows by id and digest, so the texts are dealt out by id and a
    large group of copies stays spread.
    """
    stay = find_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("stay_id"), F.col("text_sha256").alias("stay_digest")).distinct()
    rows = docs.select(pack(docs).alias("doc"), F.col("doc_id").alias("own_id"), F.sha2(text_of(), 256).alias("digest"))
    found = rows.join(stay, F.col("own_id").eqNullSafe(F.col("stay_id")) & (F.col("digest") == F.col("stay_digest")),
                      "left_semi")
    return found.groupBy("own_id", "digest").agg(F.first("doc").alias("doc")).select("doc.*")
