"""Byte-level BPE as a transducer that looks ahead a bounded number of bytes.

The merge list fixes how far: no token is longer than ``lookahead`` bytes, and cutting an
encoding at a token's end leaves the encoding of the text up to there.  So whatever
follows, the encoding continues one of the encodings that end within the last
``lookahead`` bytes.  The tokens which all of those share are final and are given out;
only the rest is kept.  A word that ends within that distance is merged directly.

Decoding feeds the tokens' bytes to an incremental UTF-8 decoder, which holds no more than an
unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.batches import map_batches, text_of

#: How the byte-level tokenizer splits text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_REMEMBERED = 250_000
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 62
DECODED_AT_ONCE = 1 << 14


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, read once by the caller and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.ids = {raw(token): number for token, number in data["model"]["vocab"].items()}
        #: For each pair, its place in the merge list with the joined token's id in the low bits.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = map(raw, merge if isinstance(merge, list) else merge.split(" "))
            self.merges[self.ids[left], self.ids[right]] = rank << ID_BITS | self.ids[left + right]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.tokens = {number: token for token, number in self.ids.items()}
        self.tokens |= {number: text.encode() for text, number in self.special.items()}
        self.lookahead = max(map(len, self.ids))
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        #: One object for each id, so that remembered words share them.
        self.shared = {number: number for number in self.tokens}


class Encoder:
    """Encodes texts; remembers the words it met last."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(WORD_PATTERN).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        names = "|".join(regex.escape(s) for s in sorted(vocabulary.special, key=len, reverse=True))
        self.parts = regex.compile(f"({names})").split if names else lambda text: [text]

    def encode(self, text: str) -> list[int]:
        """The token ids of a text; the names of special tokens in it become those tokens."""
        out: list[int] = []
        for i, part in enumerate(self.parts(text)):
            if i % 2:
                out.append(self.vocabulary.special[part])
                continue
            known = self.known
            for word in self.split(part):
                found = known.get(word)
                if found is None:
                    found = self._learn(word)
                out.extend(found)
        return out

    def words(self, text: str) -> Iterator[str]:
        """The pieces that are encoded one by one; what follows a piece depends only on the text after it."""
        for i, part in enumerate(self.parts(text)):
            yield from [part] if i % 2 else self.split(part)

    def count(self, word: str) -> int:
        """The number of tokens of one piece."""
        found = self.known.get(word)
        if found is None:
            found = (self.vocabulary.special[word],) if word in self.vocabulary.special else self._learn(word)
        return len(found)

    def _learn(self, word: str) -> tuple[int, ...]:
        data = word.encode("utf-8")
        if len(data) > self.vocabulary.lookahead:
            return tuple(self.stream([data]))
        if len(self.known) >= MOST_REMEMBERED:
            self.known.clear()
        found = self.known[word] = tuple(map(self.vocabulary.shared.__getitem__, self.merge(data)))
        return found

    def merge(self, data: bytes) -> list[int]:
        """Merge a short byte string, the earliest merge of the list first and from the left."""
        parts = [self.vocabulary.bytes[b] for b in data]
        rank = self.vocabulary.merges.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            parts[i:i + 2] = [best & ID_MASK]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_MERGE)
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens next to each other stay as they are."""
        if (left, right) not in self.fits:
            if len(self.fits) >= MOST_REMEMBERED:
                self.fits.clear()
            tokens = self.vocabulary.tokens
            self.fits[left, right] = self.merge(tokens[left] + tokens[right]) == [left, right]
        return self.fits[left, right]

    def stream(self, pieces: Iterable[bytes]) -> Iterator[int]:
        """Encode one word of any length that arrives in pieces, giving out tokens once they are final.

        ``last`` holds, for each end within reach, the last token of the encoding that stops there.
        """
        ids, tokens, reach = self.vocabulary.ids, self.vocabulary.tokens, self.vocabulary.lookahead
        held, base, last = b"", 0, {0: None}
        for piece in pieces:
            for byte in piece:
                held += bytes([byte])
                end = base + len(held)
                for start in range(max(base, end - reach), end):
                    token = ids.get(held[start - base:])
                    before = last.get(start, -1)
                    if token is not None and before != -1 and (before is None or self._fit(before, token)):
                        last[end] = token
                        break
                if len(held) >= 4 * reach:
                    final, cut = self._shared(last, base, end - reach, end, tokens)
                    yield from final
                    if final:
                        held, base = held[cut - base:], cut
                        last = {at: token for at, token in last.items() if at >= cut}
        yield from self._path(last, base, base + len(held), tokens)[0]

    def _path(self, last: dict, base: int, end: int, tokens: dict) -> tuple[list[int], list[int]]:
        """The tokens from ``base`` to ``end``, and where each ends."""
        path, ends = [], []
        while end > base:
            path.append(last[end])
            ends.append(end)
            end -= len(tokens[last[end]])
        return path[::-1], ends[::-1]

    def _shared(self, last: dict, base: int, low: int, high: int, tokens: dict) -> tuple[list[int], int]:
        """The tokens that all encodings ending in (low, high] begin with, and where they end."""
        live = {end for end in range(low + 1, high + 1) if end in last}
        while len(live) > 1:
            end = max(live)
            live.remove(end)
            live.add(max(base, end - len(tokens[last[end]])) if end > base else base)
        cut = live.pop()
        return self._path(last, base, cut, tokens)[0], cut


class Decoder:
    """Turns token ids back into text, some at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.table = vocabulary.tokens

    def decode(self, ids: list[int]) -> str:
        """The text of the tokens; bytes that aren't UTF-8 become replacement characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        of = self.table.__getitem__
        out = [machine.decode(b"".join(map(of, ids[at:at + DECODED_AT_ONCE]))) for at in range(0, len(ids), DECODED_AT_ONCE)]
        return "".join(out) + machine.decode(b"", final=True)


def _lists(rows: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.fromiter(chain.from_iterable(rows), dtype=np.int32, count=int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _rows(lists: pa.ListArray) -> Iterator[list[int]]:
    """The rows of a list column; reading them from one flat array is much faster than one by one."""
    flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return (flat[low:high].tolist() for low, high in zip(ends, ends[1:]))


def encode_documents(docs: DataFrame, definition: str, decoded: bool = False, rows: int = 256) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text; a missing text has none.

    With ``decoded``, a column ``text`` holds what the ids stand for.  ``definition`` is the
    tokenizer's JSON text.  ``rows`` texts are encoded before their ids are passed on, which
    bounds the memory a task needs.
    """

    def start():
        encoder = Encoder(Vocabulary(definition))
        decoder = Decoder(encoder.vocabulary)

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                found = [encoder.encode(t) for t in part.column("text").to_pylist()]
                out = {"doc_id": part.column("doc_id"), "ids": _lists(found)}
                yield out | {"text": list(map(decoder.decode, found))} if decoded else out

        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), start,
                       f"doc_id {kind}, ids array<int>" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, definition: str, rows: int = 256) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the text that the ids stand for."""

    def start():
        decoder = Decoder(Vocabulary(definition))

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield {"doc_id": part.column("doc_id"), "ids": part.column("ids"),
                       "text": [decoder.decode(ids) for ids in _rows(part.column("ids"))]}

        return step

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), start, f"doc_id {kind}, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for comparing tokenizer versions."""
    return encode_documents(docs, definition, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
