"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a chain of text blocks.  Each block is main text or not; weights on its features
and on pairs of neighbouring labels give every labelling of the page a probability.  The
weights are learned from labelled pages, and the most probable labelling of a page is found
with the Viterbi algorithm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.batches import map_batches, text_of
from promptframe.llm.page_blocks import Block, read_blocks
from promptframe.llm.page_layouts import labelled_pages


@dataclass(frozen=True)
class ChainModel:
    """How much each feature speaks for main text, and how well labels follow one another (before, after)."""

    weights: dict[str, float]
    follow: np.ndarray

    def choose(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks."""
        (stay_out, enter), (leave, stay_in) = self.follow.tolist()
        out, into, came = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            gain = block.around + sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                from_out, from_in = (out + stay_out, into + leave), (out + enter, into + stay_in)
                came.append((from_out[1] > from_out[0], from_in[1] > from_in[0]))
                out, into = max(from_out), max(from_in)
            into += gain
        labels = [into > out] if blocks else []
        for back in reversed(came):
            labels.append(back[labels[-1]])
        return labels[::-1]


def fit(pages: list[list[Block]], steps: int = 300, rate: float = 0.1, penalty: float = 1e-4, least: int = 3) -> ChainModel:
    """Learn the weights that make the blocks' own labels most probable.

    All pages are handled side by side, one position of the chain at a time.
    """
    counts = Counter(f for page in pages for block in page for f in block.features)
    names = sorted(f for f, n in counts.items() if n >= least)
    number = {f: i for i, f in enumerate(names)}
    longest = max(map(len, pages), default=0)
    inputs = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
    truth = np.zeros((len(pages), longest), dtype=np.int64)
    real = np.zeros((len(pages), longest), dtype=bool)
    for p, page in enumerate(pages):
        for t, block in enumerate(page):
            inputs[p, t, [number[f] for f in block.features if f in number]] = 1
            truth[p, t], real[p, t] = block.labelled, True
    weights, follow = np.zeros(len(names)), np.zeros((2, 2))
    pairs = np.zeros((2, 2))
    both = real[:, 1:]
    np.add.at(pairs, (truth[:, :-1][both], truth[:, 1:][both]), 1)
    seen_w, seen_f = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps if longest else 0):
        gain = inputs @ weights
        scores = np.stack([np.zeros_like(gain), gain], axis=2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follow, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(follow + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        inside = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
        joint = np.exp(ahead[:, :-1, :, None] + follow + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        error = np.where(real, truth - inside, 0)
        for value, slope, seen in ((weights, np.tensordot(error, inputs, 2) / len(pages) - penalty * weights, seen_w),
                                   (follow, (pairs - joint[both].sum(axis=0)) / len(pages) - penalty * follow, seen_f)):
            seen += slope * slope
            value += rate * slope / np.sqrt(seen)
    return ChainModel(dict(zip(names, weights.tolist())), follow)


def train_on_layouts(pages: DataFrame, sampled: int = 200, layouts: int = 600, longest: int = 600, most: int = 5000,
                     seed: int = 0) -> ChainModel:
    """Train on labelled layouts filled with text of this corpus.

    ``sampled`` pages, picked by a hash of their id, lend their blocks of up to ``longest`` characters, ``most`` of
    them at most; ``layouts`` pages are made of these.
    """

    def start():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            for html in batch.column("html").to_pylist():
                yield {"text": [b.text for b in read_blocks(html, {}) if len(b.text) <= longest]}

        return step

    # Ids are picked first, so that only the html of picked pages is read.
    picked = pages.select("page_id").where("page_id is not null").distinct().orderBy(
        F.xxhash64("page_id"), "page_id").limit(sampled).collect()
    chosen = pages.where(F.col("page_id").isin([row["page_id"] for row in picked])).select(text_of("html").alias("html"))
    rows = map_batches(chosen, start, "text string").distinct().orderBy(F.xxhash64("text"), "text").limit(most).collect()
    return fit([read_blocks(page) for page in labelled_pages(sorted(row["text"] for row in rows), layouts, seed)])


def extract(pages: DataFrame, model: ChainModel) -> DataFrame:
    """The main text of every page.

    Returns for every row ``page_id``, ``url``, ``text`` and ``n_chars``.  Blocks are joined in page
    order by an empty line.  A page without main text, or without html, has an empty text.
    """

    def start():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            texts = []
            for html in batch.column("html").to_pylist():
                blocks = read_blocks(html, model.weights)
                texts.append("\n\n".join(b.text for b, main in zip(blocks, model.choose(blocks)) if main))
            yield {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))}

        return step

    kinds = [f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return map_batches(pages.select("page_id", "url", text_of("html").alias("html")), start,
                       ", ".join([*kinds, "text string", "n_chars long"]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Train on layouts filled from these pages, then extract the main text of all of them."""
    return extract(pages, train_on_layouts(pages))
