"""Score documents with a log-bilinear language model.

The model knows every word of the corpus by its class: each of the most frequent words is a class
of its own, and all others are grouped by their last two bytes, which tell languages and
kinds of words apart.  It predicts the class of a word from the classes of the two before it, and then the
word within its class by the word's count.  Each context class has a vector, scaled
by its distance; their sum is compared with the vectors of all classes that may follow.
It is trained with noise-contrastive estimation: telling the classes in the corpus from
classes drawn by frequency, which needs no sum over all of them.  Every task trains on all its
texts from the same start, and the results are averaged with their token counts as
weights.  For scoring, one matrix product over all contexts gives the sums that
turn scores into probabilities.

Counts of very many words never meet in one place: those of
frequent words, a fixed number, travel to the tasks, and the rest are joined.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.batches import map_batches, text_of
from promptframe.session import materialize

#: Stands for the end of a text; no word can hold a line break.
END = b"\n"
ROWS_AT_ONCE = 512
MOST_COUNTED = 500_000


@dataclass(frozen=True)
class Settings:
    """Sizes of the model and of what is sent to the tasks."""

    classes: int = 512
    width: int = 16
    noise: int = 16
    batch: int = 4096
    rate: float = 0.1
    rounds: int = 1
    sent_words: int = 200_000
    seed: int = 0


@dataclass
class Model:
    """Vectors of context words and of predicted words, a scale for each distance, and a bias for each word."""

    context: np.ndarray
    target: np.ndarray
    near: np.ndarray
    far: np.ndarray
    bias: np.ndarray
    normal: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.float32))

    @classmethod
    def start(cls, shares: np.ndarray, width: int, seed: int) -> Model:
        """A model that predicts each word by its share of the corpus."""
        draw = np.random.default_rng(seed)
        size = (len(shares), width)
        return cls(draw.normal(0, 0.1, size).astype(np.float32), draw.normal(0, 0.1, size).astype(np.float32),
                   np.ones(width, dtype=np.float32), np.full(width, 0.5, dtype=np.float32), np.log(shares).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.target, self.near, self.far, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def filled(self, values: np.ndarray) -> Model:
        """A model of the same shape with other values."""
        out, at = [], 0
        for part in self.parts():
            out.append(values[at:at + part.size].reshape(part.shape).astype(np.float32))
            at += part.size
        return Model(*out)

    def normalised(self) -> Model:
        """Work out the log of the summed scores for every context, a block of contexts at a time."""
        size = len(self.bias)
        far, near = self.context * self.far, self.context * self.near
        self.normal = np.empty(size * size, dtype=np.float32)
        for i in range(size):
            scores = (far[i] + near) @ self.target.T + self.bias
            top = scores.max(axis=1)
            self.normal[i * size:(i + 1) * size] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return self

    def log_probability(self, far: np.ndarray, near: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each word after its two context words."""
        predicted = (self.context * self.far)[far] + (self.context * self.near)[near]
        score = np.einsum("ij,ij->i", predicted, self.target[word]) + self.bias[word]
        return score - self.normal[far * len(self.bias) + near]


class Trainer:
    """Noise-contrastive training with a step size of its own for each parameter."""

    def __init__(self, model: Model, shares: np.ndarray, settings: Settings):
        self.model, self.settings = model, settings
        self.shares, self.log_noise = np.cumsum(shares), np.log(settings.noise * shares).astype(np.float32)
        self.draw = np.random.default_rng(settings.seed)
        self.seen = [np.full(p.shape, 1e-3, dtype=np.float32) for p in model.parts()]
        self.tokens = 0

    def _gather(self, index: np.ndarray, values: np.ndarray) -> np.ndarray:
        size = len(self.model.bias)
        return np.stack([np.bincount(index, column, size) for column in values.T], axis=1).astype(np.float32)

    def learn(self, far: np.ndarray, near: np.ndarray, word: np.ndarray) -> None:
        """Train on words and their contexts in batches."""
        for at in range(0, len(word), self.settings.batch):
            self._step(*(x[at:at + self.settings.batch] for x in (far, near, word)))
        self.tokens += len(word)

    def _step(self, far: np.ndarray, near: np.ndarray, word: np.ndarray) -> None:
        m, count = self.model, len(word)
        noise = np.minimum(np.searchsorted(self.shares, self.draw.random(self.settings.noise)), len(self.shares) - 1)
        predicted = m.context[far] * m.far + m.context[near] * m.near
        real = np.einsum("ij,ij->i", predicted, m.target[word]) + m.bias[word] - self.log_noise[word]
        false = predicted @ m.target[noise].T + m.bias[noise] - self.log_noise[noise]
        up = (1 / (1 + np.exp(np.clip(real, -30, 30)))) / count
        down = (1 / (1 + np.exp(np.clip(-false, -30, 30)))) / count
        to_predicted = up[:, None] * m.target[word] - down @ m.target[noise]
        target = self._gather(word, up[:, None] * predicted)
        np.subtract.at(target, noise, down.T @ predicted)
        bias = np.bincount(word, up, len(m.bias)) - np.bincount(noise, down.sum(axis=0), len(m.bias))
        context = self._gather(far, to_predicted * m.far) + self._gather(near, to_predicted * m.near)
        steps = [context, target, (to_predicted * m.context[near]).sum(axis=0), (to_predicted * m.context[far]).sum(axis=0), bias]
        for part, step, seen in zip(m.parts(), steps, self.seen):
            seen += step * step
            part += self.settings.rate * step / np.sqrt(seen)


def words_of(text: bytes) -> list[bytes]:
    """Words parted by ASCII white space, ASCII letters in lower case, and the end of the text."""
    return [*text.lower().split(), END]


def is_held_out() -> Column:
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1


def count_words(training: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts; each task adds up its own before the shuffle."""

    def start():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            counts: Counter = Counter()
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                counts.update(words_of(text))
                if len(counts) > MOST_COUNTED:
                    yield {"word": list(counts), "count": list(counts.values())}
                    counts.clear()
            yield {"word": list(counts), "count": list(counts.values())}

        return step

    parts = map_batches(training.select(text_of().alias("text")), start, "word binary, count long")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The frequent words with their counts, most frequent first: at most ``most`` of them.

    Counts are put in classes that each span a twelfth of their size, and as many whole classes are
    taken as fit.  So no task has to sort or hand over more words than are returned.
    """
    size_class = F.floor(F.log2("count") * 8)
    classes = counts.groupBy(size_class.alias("class")).count().orderBy(F.desc("class")).collect()
    lowest, words = None, 0
    for row in classes:
        words += row["count"]
        if words > most:
            break
        lowest = row["class"]
    if lowest is None:
        return []
    found = [(bytes(r["word"]), r["count"]) for r in counts.where(size_class >= lowest).toLocalIterator()]
    return sorted(found, key=lambda pair: (-pair[1], pair[0]))


def ending_of(word: bytes) -> int:
    """A number for the last two bytes of a word."""
    return zlib.crc32(word[-2:])


class Lexicon:
    """The frequent words with their counts, most frequent first, and the class of every word."""

    def __init__(self, words: list[bytes], counts: np.ndarray, classes: int):
        self.number = {word: i for i, word in enumerate(words)}
        self.log_count = np.log10(np.append(counts, 0) + 0.5)
        self.own = min(len(words), classes // 2)
        self.endings = classes - self.own
        self.listed = np.array([i if i < self.own else self.own + ending_of(w) % self.endings for i, w in enumerate(words)] + [0])

    def class_sizes(self, counts: DataFrame) -> np.ndarray:
        """For each class the counts of its words, each with half an occurrence more, and as much for words never seen."""
        ending = (F.crc32(F.substring("word", -2, 2)) % self.endings).alias("ending")
        sizes = np.append(10.0 ** self.log_count[:self.own], np.full(self.endings, 0.5))
        for row in counts.groupBy(ending).agg(F.sum(F.col("count") + 0.5).alias("size")).collect():  # a row for each class at most
            sizes[self.own + row["ending"]] += row["size"]
        for word, i in self.number.items():
            if i < self.own:
                sizes[self.own + ending_of(word) % self.endings] -= sizes[i]
        return sizes

    def read(self, texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """All words of some texts, their numbers (-1: not in the list) and classes, and where each text starts."""
        rows = [words_of(t) for t in texts]
        starts = np.cumsum([0, *map(len, rows)])[:-1]
        words = list(chain.from_iterable(rows))
        get = self.number.get
        numbers = np.fromiter((get(w, -1) for w in words), dtype=np.int64, count=len(words))
        classes = self.listed[numbers]
        for at in np.flatnonzero(numbers < 0).tolist():
            classes[at] = self.own + ending_of(words[at]) % self.endings
        return words, numbers, classes, starts

    def contexts(self, word: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The classes of the two words before each word, and of the word; texts start after an end."""
        end = self.listed[self.number[END]] if END in self.number else self.own + ending_of(END) % self.endings
        near, far = np.roll(word, 1), np.roll(word, 2)
        near[starts] = far[starts] = end
        second = starts + 1
        far[second[second < len(word)]] = end
        return far, near, word


def _batches_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE))


def train(training: DataFrame, lexicon: Lexicon, shares: np.ndarray, settings: Settings) -> Model:
    """Train on every text; what the tasks learn is averaged by Spark, one value of the model at a time."""
    model = Model.start(shares, settings.width, settings.seed)
    for _ in range(settings.rounds):
        begin = model

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(begin.filled(begin.flat()), shares, settings)
            for batch in batches:
                for part in _batches_of(batch):
                    *_, classes, starts = lexicon.read(part.column("text").cast(pa.binary()).to_pylist())
                    trainer.learn(*lexicon.contexts(classes, starts))
            if trainer.tokens:
                values = trainer.model.flat().astype(np.float64)
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(values), dtype=np.int32), "value": values,
                                                  "weight": np.full(len(values), float(trainer.tokens))})

        learned = training.select(text_of().alias("text")).mapInArrow(run, "place int, value double, weight double")
        mean = (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")
        rows = learned.groupBy("place").agg(mean).collect()  # as many rows as the model has values
        if rows:
            values = np.zeros(len(rows))
            values[[r["place"] for r in rows]] = [r["value"] for r in rows]
            model = model.filled(values)
    return model.normalised()


def score_documents(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score every text with a model learned from four fifths of them.

    Returns for every row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 of the
    smoothed word frequencies) and ``score``, the model's log10 probability of the text.  A
    missing text counts as empty and has only its end.  Without training texts all tokens are
    unknown.  Repeated rows are scored, and learned from, one by one.
    """
    training = docs.where(~is_held_out()).select("text")
    counts = materialize(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = most_frequent(counts, settings.sent_words)
    sizes = np.array([count for _, count in frequent], dtype=np.float64)
    lexicon = Lexicon([word for word, _ in frequent], np.array([n for _, n in frequent], dtype=np.float64), settings.classes)
    sizes = lexicon.class_sizes(counts)
    model = train(training, lexicon, sizes / sizes.sum(), settings)
    log_sizes = np.log10(sizes)

    def start():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            for part in _batches_of(batch):
                words, numbers, classes, starts = lexicon.read(part.column("text").cast(pa.binary()).to_pylist())
                far, near, word = lexicon.contexts(classes, starts)
                listed, log_count = numbers >= 0, lexicon.log_count[numbers]
                log_count[~listed] = 0.0  # joined later
                score = model.log_probability(far, near, word) / math.log(10)
                score = score + log_count - log_sizes[word]
                lengths = np.diff(np.append(starts, len(words)))
                unlisted = np.flatnonzero(~listed)
                where = np.searchsorted(starts, unlisted, side="right") - 1
                rare: list[list[bytes]] = [[] for _ in starts]
                for row, at in zip(where.tolist(), unlisted.tolist()):
                    rare[row].append(words[at])
                yield {"row": part.column("row"), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                       "n_tokens": lengths, "n_listed": np.add.reduceat(listed.astype(np.int64), starts),
                       "logs": np.add.reduceat(log_count, starts), "score": np.add.reduceat(score, starts), "rare": rare}

        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", is_held_out().alias("held_out"),
                       text_of().alias("text"))
    # Written once, so that the row numbers stay the same in both uses below.
    scored = materialize(map_batches(rows, start, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_listed long, "
                                                  "logs double, score double, rare array<binary>"))
    unlisted = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    extra = unlisted.groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_logs"),
                                        F.count("count").alias("n_rare_known"))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    per_token = math.log10(total + 0.5 * (distinct + 1))
    return scored.drop("rare").join(extra, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_listed") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + rare_logs).alias("score"))
