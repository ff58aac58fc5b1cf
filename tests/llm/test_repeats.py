"""Repeated passages and phrases against plain restatements, on small rows made up for the tests."""

import hashlib
import random
import re
import sys
from collections import Counter

import pytest

from promptframe.llm import collocations, repeats
from promptframe.llm.bitmaps import BitMap

SCHEMA = "doc_id long, text string, lang string, gram int, `a.b` int"


def _texts():
    pick = random.Random(3)
    letters = "abcdefgh é,.\n"
    base = ["".join(pick.choices(letters, k=pick.randint(0, 400))) for _ in range(30)]
    shared = "".join(pick.choices(letters, k=60))
    out = base + [b[:90] + "!" + b[91:] for b in base[:12]] + [b + shared for b in base[5:15]] + base[:4]
    out += [None, "", "x" * 300, "ab" * 100, "x" * 29, "y" * 30, shared + "1" + shared + "2" + shared[20:]]
    pick.shuffle(out)
    return out


def _expected(rows, length):
    seen, out = {}, {}
    for doc_id, text in sorted(set(rows)):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen[data[at:at + length]] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[doc_id, text] = (doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    return Counter(out[r] for r in rows)


@pytest.mark.parametrize("block_rows", [4000, 3])
def test_remove_repeats(spark, block_rows):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, None, 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = repeats.remove_repeats(docs, 30, block_rows, 1 << 15).collect()
    assert Counter(map(tuple, got)) == _expected([(i, t or "") for i, t in enumerate(texts)], 30)


def test_remove_repeats_with_shared_and_missing_ids(spark):
    text, other = "abcdefghijklmnopqrstuvwxyz", "zyxwvu"
    rows = [(None, text), (1, text), (1, text), (2, other + text[:20]), (None, text)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    assert Counter((r.doc_id, r.n_removed) for r in got) == Counter([(None, 0), (None, 0), (1, 26), (1, 26), (2, 20)])
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_remove_repeats_in_many_partitions(spark):
    """Runs with the same gram meet in one task, also when others are compared window by window."""
    pick = random.Random(5)
    shared = ["".join(pick.choices("abcdefgh", k=45)) for _ in range(60)]
    texts = [pick.choice("xyz") * pick.randint(1, 9) + text + "".join(pick.choices("klmn", k=9)) for text in shared for _ in range(3)]
    texts += ["".join(pick.choices("opqr", k=9)) + shared[0] + "".join(pick.choices("opqr", k=9)) for _ in range(9)]
    pick.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = repeats.remove_repeats(docs, 30, 6, 1 << 15).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(map(tuple, got)) == _expected(list(enumerate(texts)), 30)


def test_later_occurrences_are_one_for_each_context():
    contexts = [(doc, 0, ("k" * (doc % 7) + "abcdefghijkl" + "mnopqrst"[:doc % 8]).encode()) for doc in range(200)]
    found = list(repeats.later_occurrences(contexts, 12))
    assert len(found) == len({doc for doc, *_ in found}) == 199


def test_later_occurrences_call_python_for_contexts_not_for_windows():
    pick = random.Random(7)
    shared = bytes(pick.choices(range(97, 123), k=119))
    contexts = [(doc, 0, shared[:pick.randint(80, 119)] if doc % 2 else bytes(pick.choices(range(97, 123), k=119))) for doc in range(300)]
    calls = Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        found = list(repeats.later_occurrences(contexts, 60))
    finally:
        sys.setprofile(None)
    assert len(found) == 149
    assert calls["call"] + calls["c_call"] < sum(len(text) - 59 for *_, text in contexts) / 3


def test_passages_that_a_text_repeats_of_itself_are_found_with_its_runs(spark):
    """Also where they are far apart, and with zero bytes, which end a string elsewhere."""
    pick = random.Random(8)
    parts = ["".join(pick.choices("ab\0", k=k)) for k in (50_000, 250_000)]
    rows = [(1, parts[0] + parts[1] + parts[0]), (2, "-" * 500), (3, parts[0][:20] + "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = repeats.run_rows(docs.withColumnRenamed("doc_id", "doc"), 40, BitMap(spark.range(0).select("id"), 1 << 15))
    found = sorted((r.doc, r.place // 40, r.until) for r in runs.where("until is not null").collect())
    assert [f for f in found if f[0] == 2] == [(2, 1, 500)]
    assert any(doc == 1 and start < 300_100 and end > 349_900 for doc, start, end in found)
    assert Counter(map(tuple, repeats.remove_repeats(docs, 40, map_bits=1 << 15).collect())) == _expected(rows, 40)


def test_maximal_repeats():
    pick = random.Random(9)
    contexts = ["".join(pick.choices("ab", k=pick.randint(1, 40))).encode() for _ in range(12)]
    want = {}
    for size in range(5, 41):
        spots = {}
        for c, text in enumerate(contexts):
            for at in range(len(text) - size + 1):
                spots.setdefault(text[at:at + size], []).append((c, at))
        for found in spots.values():
            before = {contexts[c][at - 1] if at else (c, at) for c, at in found}
            after = {contexts[c][at + size] if at + size < len(contexts[c]) else (c, at) for c, at in found}
            if len(found) > 1 and len(before) > 1 and len(after) > 1:
                want[tuple(found)] = size
    assert {tuple(sorted(m)): size for size, m in repeats.maximal_repeats(contexts, 5)} == want


def test_long_texts_are_cut_between_windows(monkeypatch):
    pick = random.Random(2)
    text = bytes(pick.choices(range(97, 101), k=3000))
    whole = [set(), set()]
    for found, piece in zip(whole, (1 << 18, 500)):
        monkeypatch.setattr(repeats, "PIECE_BYTES", piece)
        for _, first, more, *_ in repeats.Runs(40)([text]):
            found.update(p for a, n in zip(first, more) for p in range(a, a + n + 1))
    assert whole[0] == whole[1] == set(range(3000 - 39))


def _phrases(rows, least, most):
    times, words, longer = Counter(), Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            times.update((lang, *own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    common = {k: a for k, a in times.items() if len(k) > 2 and a >= least}
    for (lang, *own), a in common.items():
        for inner in (own[:2], own[1:]) if len(own) == 3 else ():
            longer[lang, *inner] = max(longer[lang, *inner], a)
    found = {}
    for (lang, *own), a in common.items():
        cuts = [(times[lang, *own[:k]], times[lang, *own[k:]]) for k in range(1, len(own))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        if 100 * longer[lang, *own] < 50 * a:
            found.setdefault(lang, []).append((-score, -a, " ".join(own).encode(), left, right))
    return {(lang, rank, p.decode(), -a, x, y, words[lang], -score) for lang, own in found.items()
            for rank, (score, a, p, x, y) in enumerate(sorted(own)[:most], 1)}


@pytest.mark.parametrize("block_words", [1_400_000, 50])
def test_collocations(spark, monkeypatch, block_words):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(collocations, "PART_BYTES", block_words)
    pick = random.Random(4)
    words = "New York the of a River Bank é ü x\x00y city".split(" ")
    weights = [9, 9, 20, 15, 10, 3, 3, 2, 1, 1, 5]
    texts = ["".join(w + pick.choice([" ", " ", " ", "\t", ", ", "\r\n", "  "]) for w in pick.choices(words, weights, k=pick.randint(0, 80)))
             for _ in range(120)]
    rows = [(pick.choice(["en", "en", "de", None]), t) for t in [*texts, *texts[:5], None, "", " ", ".", "new york " * 500]]
    docs = spark.createDataFrame([(i, t, lang, 1, 2) for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(5)
    got = collocations.collocations(docs, most=40, filter_bits=1 << 15).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _phrases(rows, 10, 40)
    assert collocations.collocations(docs.limit(0), filter_bits=1 << 15).collect() == []
