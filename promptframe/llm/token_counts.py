"""Token counts that follow edits without encoding a document again.

A document is a tree: leaves hold some tokenizer words each, and every node the number of
characters and tokens below it.  An edit is looked up by its character position.  Only the
words it touches are encoded again, with a little text before them and as much after as it takes
until the old word boundaries hold again; then the sums above the changed leaves are brought
up to date.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from promptframe.llm.batches import map_batches, text_of
from promptframe.llm.bpe import Encoder, Vocabulary

LEAF_WORDS = 64
#: Personal data that is replaced before training, with the text that takes its place.
MASKS = ((re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), "[email]"),
         (re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])"), "[address]"),
         (re.compile(r"(?<!\w)\+?\d[\d ()-]{7,}\d(?!\w)"), "[phone]"))

Edit = tuple[int, int, str]


class CountTree:
    """Token counts of one text, open to edits."""

    def __init__(self, encoder: Encoder, text: str):
        self.encoder = encoder
        #: How far past its end the choice of a word may look.
        self.context = max([2, *map(len, encoder.vocabulary.special)])
        words = list(encoder.words(text))
        self.leaves = [words[at:at + LEAF_WORDS] for at in range(0, len(words), LEAF_WORDS)] or [[]]
        self.size = 1
        while self.size < len(self.leaves):
            self.size *= 2
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, leaf in enumerate(self.leaves):
            self._sum(i, leaf)
        for node in range(self.size - 1, 0, -1):
            self._add(node)
        self.encoded = 0

    def _sum(self, leaf: int, words: list[str]) -> None:
        self.chars[self.size + leaf] = sum(map(len, words))
        self.tokens[self.size + leaf] = sum(map(self.encoder.count, words))

    def _add(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        """The number of tokens of the whole text."""
        return self.tokens[1]

    def text(self) -> str:
        return "".join(word for leaf in self.leaves for word in leaf)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and the position where that leaf starts."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if at >= before + self.chars[node]:
                before += self.chars[node]
                node += 1
        return min(node - self.size, len(self.leaves) - 1), before

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``end``."""
        leaf, before = self._find(max(0, start - self.context))
        before = before if leaf < len(self.leaves) - 1 else self.chars[1] - self.chars[self.size + leaf]
        kept = 0
        while kept < len(self.leaves[leaf]) and before + len(self.leaves[leaf][kept]) + self.context <= start:
            before += len(self.leaves[leaf][kept])
            kept += 1
        # Old words from here on, leaf by leaf, until the new words meet one of their boundaries.
        old, last = self.leaves[leaf][kept:], leaf
        while True:
            done = last == len(self.leaves) - 1
            passage = "".join(old)
            if before + len(passage) >= end + self.context or done:
                edited = passage[:start - before] + new + passage[end - before:]
                met = self._meet(edited, old, start - before + len(new), end - start - len(new), done)
                if met:
                    break
            last += 1
            old += self.leaves[last]
        words, used = met
        self.encoded += sum(map(len, words))
        rest = old[used:]
        changed = range(leaf, last + 1)
        self.leaves[leaf] = self.leaves[leaf][:kept] + words + (rest if last == leaf else [])
        for i in changed[1:]:
            self.leaves[i] = rest[-len(self.leaves[i]):] if i == last and rest else []
        if last > leaf and len(rest) > len(self.leaves[last]):
            self.leaves[leaf] += rest[:len(rest) - len(self.leaves[last])]
        nodes = set()
        for i in changed:
            self._sum(i, self.leaves[i])
            nodes.add((self.size + i) // 2)
        while nodes and nodes != {0}:
            for node in nodes:
                self._add(node)
            nodes = {node // 2 for node in nodes}

    def _meet(self, edited: str, old: list[str], after: int, shift: int, done: bool) -> tuple[list[str], int] | None:
        """New words up to the first old boundary behind the edit, and how many old words they replace."""
        bounds, at = {}, 0
        for i, word in enumerate(old):
            bounds[at] = i
            at += len(word)
        words, at = [], 0
        for word in self.encoder.words(edited):
            if at >= after and at + shift in bounds:
                return words, bounds[at + shift]
            if not done and at + len(word) + self.context > len(edited):
                return None  # this word might look different with more text behind it
            words.append(word)
            at += len(word)
        return (words, len(old)) if done else None


def masking_edits(text: str) -> list[Edit]:
    """Edits that replace personal data, without overlaps, from the end of the text to its start."""
    found = sorted((m.start(), m.end(), new) for pattern, new in MASKS for m in pattern.finditer(text))
    edits: list[Edit] = []
    for edit in found:
        if not edits or edit[0] >= edits[-1][1]:
            edits.append(edit)
    return edits[::-1]


def count_with_masking(docs: DataFrame, definition: str) -> DataFrame:
    """Token counts of every text, as it is and with personal data masked.

    Returns for every row ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_masked`` and
    ``n_chars_encoded_again``.  ``definition`` is the tokenizer's JSON text.  A missing text has no tokens.
    """

    def start():
        encoder = Encoder(Vocabulary(definition))

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            names = ("n_tokens", "n_edits", "n_tokens_masked", "n_chars_encoded_again")
            rows = []
            for text in batch.column("text").to_pylist():
                tree, edits = CountTree(encoder, text), masking_edits(text)
                before = tree.total
                for edit in edits:
                    tree.replace(*edit)
                rows.append((before, len(edits), tree.total, tree.encoded))
            yield {"doc_id": batch.column("doc_id")} | {name: [r[i] for r in rows] for i, name in enumerate(names)}

        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), start, f"doc_id {kind}, n_tokens long, n_edits long, "
                       "n_tokens_masked long, n_chars_encoded_again long")
