"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule compares one measured signal of a document, such as the share of
repeated words, with a cutoff.  Candidate cutoffs are tried on labelled good
documents.  One is accepted only if an exact binomial test shows, at the chosen
confidence and after correcting for the number of tests made, that it rejects no
more than the allowed share of good documents of its stratum (by default, the
document's language).  Of the accepted cutoffs the strictest is used; a rule
without one rejects nothing in that stratum.

Everything is a DataFrame expression: there is no Python in the tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.batches import SPACE_CLASS, pack, text_of

#: Candidate cutoffs of each signal, from lenient to strict; a document is rejected above one.
CUTOFFS = {
    "symbol_rate": (1.0, 0.5, 0.2, 0.1),
    "exclamation_rate": (1.0, 0.5, 0.2, 0.1),
    "capital_rate": (0.8, 0.5, 0.3, 0.2),
    "repeat_rate": (0.25, 0.2, 0.15, 0.1),
    "duplicate_line_rate": (0.9, 0.7, 0.5, 0.4),
}
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` worked out once, however often ``then`` names it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in a run of ``window`` words that the text holds twice or more.

    The runs are compared by 64-bit hashes.  Sorting them with their positions brings
    equal ones together; the positions found are then sorted again, and each adds the
    words that the one after it doesn't cover.
    """

    def count(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def same(rows: Column, i: Column, other: Column) -> Column:
            return F.coalesce(F.get(rows, i)["h"] == F.get(rows, other)["h"], F.lit(False))

        def places(rows: Column) -> Column:
            marked = F.transform(rows, lambda r, i: F.when(
                same(rows, i, i - 1) | same(rows, i, i + 1), r["at"]))
            return F.array_sort(F.array_compact(marked))

        def covered(at: Column) -> Column:
            gaps = F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            let(let(ordered, places), covered))

    # Zipping the words with themselves, shifted, lays each run out as one value to hash.
    n = F.size(words) - (window - 1)
    runs = F.transform(F.arrays_zip(*[F.slice(words, i, n) for i in range(1, window + 1)]), lambda run: F.xxhash64(run))
    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(let(runs, count))


def measures(text: Column) -> Column:
    """Counts of a text: its words, characters in them, symbols, repeated lines and repeated words."""
    words = F.array_remove(F.split(text, f"[{SPACE_CLASS}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    marks = F.regexp_replace(text, r"[^#*$%&|<>!\p{Lu}]+", "")

    def marked(found: Column, others: str) -> Column:
        return F.length(F.regexp_replace(found, others, "")).cast("long")

    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    of_marks = let(marks, lambda x: F.struct(
        marked(x, r"[^#*$%&|<>]+").alias("n_symbols"),
        marked(x, "[^!]+").alias("n_exclamations"),
        marked(x, r"[^\p{Lu}]+").alias("n_capitals")))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), of_marks.alias("marks"))


def signals(m: Column) -> dict[str, Column]:
    """The signals that rules compare with cutoffs; zero where a text has nothing to measure."""

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    words, lines, marks = m["words"], m["lines"], m["marks"]
    return {
        "symbol_rate": share(marks["n_symbols"], words["n_words"]),
        "exclamation_rate": share(marks["n_exclamations"], words["n_words"]),
        "capital_rate": share(marks["n_capitals"], words["word_chars"]),
        "repeat_rate": share(words["n_repeat_words"], words["n_words"]),
        "duplicate_line_rate": share(lines["n_dup_lines"], lines["n_lines"]),
    }


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """The chance of ``k`` or fewer hits in ``n`` trials that each hit with chance ``share``.

    Only asked for ``k`` below the expected number of hits; above that it gives 1,
    which no test accepts.
    """
    odds = math.log(share) - math.log1p(-share)
    first = n * math.log1p(-share)

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + F.lit(odds)
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(steps, F.struct(first.alias("term"), F.exp(first).alias("total")), add, lambda s: s["total"])
    return F.when(k < n * share, total).otherwise(F.lit(1.0))


def measured(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: the packed row, its stratum, counts and signals."""
    return with_signals(docs.select(pack(docs).alias("doc"), F.col(stratum).alias("stratum"),
                                    measures(text_of()).alias("m")))


def with_signals(counts: DataFrame) -> DataFrame:
    """Add the signals that follow from the counts ``m``."""
    return counts.withColumn("signals", F.struct(*[c.alias(n) for n, c in signals(F.col("m")).items()]))


def good_holdout(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good.

    An id that is labelled more than once counts as good only if every label says so.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return good.where("quality = 1").select("doc_id")


def choose_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = 0.02,
                   error: float = 0.05) -> DataFrame:
    """The strictest safe cutoff of each signal in each stratum (NULL where none is safe).

    ``false_rejections`` is the share of good documents that all rules together may
    reject in a stratum; each signal gets an equal part of it.  ``error`` is the chance
    that any accepted cutoff breaks its limit; it is divided among all tests made.
    Every labelled good document counts, and the result has a row for each of their strata.
    """
    limit = false_rejections / len(CUTOFFS)
    # Texts are measured before the join, so that only their counts are dealt out by id.  A semi-join
    # would be moved below the measuring; each id is there once, so a plain one gives the same rows.
    counted = docs.select("doc_id", F.col(stratum).alias("stratum"), measures(text_of()).alias("m"))
    marked = with_signals(counted.join(good_holdout(labels), "doc_id"))
    counts = marked.groupBy("stratum").agg(F.count("*").alias("n"), *[
        F.count_if(F.col("signals")[name] > cut).alias(f"{name}_{i}")
        for name, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)])
    tests = F.explode(F.array(*[
        F.struct(F.lit(name).alias("signal"), F.lit(cut).alias("cutoff"), F.col(f"{name}_{i}").alias("rejected"))
        for name, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)]))
    # Strata are counted before each becomes a row for every test.
    counts = counts.withColumn("strata", F.count("*").over(_everything()))
    tried = counts.select("stratum", "n", "strata", tests.alias("t"))
    per_stratum = sum(len(cuts) for cuts in CUTOFFS.values())
    safe = binomial_tail(F.col("t.rejected"), F.col("n"), limit) <= F.lit(error) / (F.col("strata") * per_stratum)
    return tried.groupBy("stratum").agg(*[
        F.min(F.when(safe & (F.col("t.signal") == name), F.col("t.cutoff"))).alias(name) for name in CUTOFFS])


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(1))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options) -> DataFrame:
    """Verdict per document: ``doc`` (the whole row), counts ``m``, ``base_failed``, ``failed``, ``kept``.

    A text with fewer than 20 words, or with over 30 % of its words in repeated runs of
    eight, always fails.  ``failed`` lists the signals above their cutoff.  A missing
    text counts as empty and fails.  Every input row gives one output row, repeated rows
    too.  Without labels only the two fixed rules apply.
    """
    # A cutoff takes over a thousand good documents to prove, so few strata are left to send to the tasks.
    cuts = choose_cutoffs(docs, labels, stratum, **options).where(F.coalesce(*CUTOFFS).isNotNull())
    with_cuts = measured(docs, stratum).join(
        F.broadcast(cuts.select(F.col("stratum").alias("cut_stratum"), F.struct(*CUTOFFS).alias("cuts"))),
        F.col("stratum").eqNullSafe(F.col("cut_stratum")), "left")
    failed = F.array_compact(F.array(*[
        F.when(F.col("signals")[name] > F.col("cuts")[name], F.lit(name)) for name in CUTOFFS]))
    words = F.col("m.words")
    base = ((words["n_words"] < MIN_WORDS)
            | (100 * words["n_repeat_words"] > MAX_REPEATED_PERCENT * words["n_words"]))
    return (with_cuts.select("doc", "m", base.alias("base_failed"), failed.alias("failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, labels, **options).where("kept").select("doc.*")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per document, with the rules it failed."""
    return judge(docs, labels).select(
        F.col("doc.doc_id").alias("doc_id"), "m.words.n_words", "m.words.word_chars", "m.marks.n_symbols",
        "m.lines.n_dup_lines", "m.words.n_repeat_words", "base_failed", "kept", F.array_join("failed", ",").alias("failed_rules"))
