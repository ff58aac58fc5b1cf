"""Corpus operators against plain restatements, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from promptframe.llm import exact_dedup, language_model, licenses, mixing, quality_rules, secrets, simhash

WORDS = "the of river stone light apache license walks under bridge morning letter mit gnu general public cc by".split()
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, `Print` string, `a.b` int"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(60)]
    texts += texts[:9] + [None, "", " \n\t ", "Word", "é à", "x" * 30_000, "a b c d e f g h " * 40, "same line\nsame line\n\nsame line"]
    texts += [texts[3] + " end", texts[3] + " End"]
    out = [(i, t, pick.choice(["en", None]), pick.choice(["a", "a", "b", None]), True, "p", 1) for i, t in enumerate(texts)]
    return [*out, out[0], out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], 1, 0) for r in rows[:30]] + [(None, 1, 0)], "doc_id long, quality int, toxic int")


def test_exact_duplicates(docs, rows):
    ids, sizes = {}, Counter()
    for doc_id, text, *_ in rows:
        ids[text or ""] = max(doc_id, ids.get(text or "", -1))
        sizes[text or ""] += 1
    want = Counter((i, ids[t or ""], sizes[t or ""], i == ids[t or ""], hashlib.sha256((t or "").encode()).hexdigest())
                   for i, t, *_ in rows)
    assert Counter(map(tuple, exact_dedup.find_duplicates(docs).collect())) == want
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter(list(ids))


def test_fingerprints_combine():
    of = exact_dedup.Fingerprinter(chunk=16)
    data = bytes(range(256)) * 40
    for k, base in enumerate(exact_dedup.BASES):
        value = 0
        for b in data:
            value = (value * base + b + 1) % exact_dedup.MODULI[k]
        assert of(data)[k] == value
    assert of(b"") == (0, 0) and of(b"\0") != of(b"\0\0")


def test_equal_fingerprints_of_different_texts(docs, rows, monkeypatch):
    monkeypatch.setattr(exact_dedup.Fingerprinter, "__call__", lambda self, data: (7, 7))
    sizes = Counter(t or "" for _, t, *_ in rows)
    found = exact_dedup.find_duplicates(docs).select("doc_id", "group_size").collect()
    texts = {i: t or "" for i, t, *_ in rows}
    assert len(found) == len(rows) and all(r.group_size == sizes[texts[r.doc_id]] for r in found)


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("most_compared", [50_000, 1])
def test_near_duplicates(docs, rows, most_compared):
    prints = {i: _print(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(docs, 4, 4, most_compared).collect()
    assert Counter(map(tuple, found)) == Counter((i, f"{prints[i]:016x}", group[i]) for i, *_ in rows)


def test_every_close_pair_shares_a_block():
    pick = random.Random(1)
    for rows in (10, 10**6, 10**10):
        masks = simhash.block_masks(4, rows)
        for _ in range(500):
            flip = sum(1 << b for b in pick.sample(range(64), 4))
            assert any(not flip & m for m in masks)


def test_one_of_each_group_stays(docs):
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    left = simhash.keep_one_each(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(groups)


def test_groups_with_shared_or_missing_ids_keep_one_each(spark):
    pick = random.Random(7)
    texts = [" ".join(pick.choices(WORDS, k=60)) for _ in range(8)]
    own = [None] * 4 + [5] * 2 + [6, 7]
    many = spark.createDataFrame([(i, t) for i, t in zip(own, texts)] * 2 + [(9, texts[0])], "doc_id long, text string")
    left = simhash.keep_one_each(many).collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(9, texts[0]), *zip(own[1:], texts[1:])])


def test_quality_counts(docs, rows, labels):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))

    found = quality_rules.quality_report(docs, labels).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((i, *counts(t)) for i, t, *_ in rows)
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in found)
    assert quality_rules.keep_good(docs, labels).columns == docs.columns


def test_binomial_tail(spark):
    cases = [(0, 100, 0.05), (3, 100, 0.05), (1, 5000, 0.004), (19, 5000, 0.004)]
    for k, n, share in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), share)).first()[0]
        assert math.isclose(got, sum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_cutoffs_spare_good_documents(spark):
    # Made-up documents: good ones have no symbols, bad ones one after each word.
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.when(
        F.col("id") % 10 > 0, F.repeat(F.concat(F.lit("word"), F.col("id"), F.lit(" ")), 3)).otherwise(F.lit("bad### ")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    cuts = quality_rules.choose_cutoffs(docs, labels).first()
    assert cuts.symbol_rate == 0.1
    few = quality_rules.choose_cutoffs(docs, labels.limit(50)).first()
    assert few.symbol_rate is None


def test_cutoffs_use_every_label(spark):
    # Only all of the 2,000 good documents in the smaller language prove its cutoffs.
    docs = spark.range(150_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"),
                                       F.when(F.col("id") % 75 == 0, "es").otherwise("en").alias("lang"))
    cuts = quality_rules.choose_cutoffs(docs, docs.select("doc_id", F.lit(1).alias("quality"))).collect()
    assert {r.stratum: r.symbol_rate for r in cuts} == {"en": 0.1, "es": 0.1}


def test_mix_reaches_its_target(docs, spark):
    text = F.repeat(F.lit("word "), 9)
    source = F.when(F.col("id") < 9000, "big").when(F.col("id") < 9900, "mid").otherwise("small")
    many = spark.range(10_000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"))
    used = mixing.mixing_plan(many, mixing.Target(repeats=4.0, block_tokens=20_000))
    turns = {r.source: r for r in used.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d"),
                                                            F.first("weight").alias("w")).collect()}
    assert turns["big"].n == turns["big"].d == 9000 and turns["small"].d == 100 and 395 <= turns["small"].n <= 400
    total = sum(r.n for r in turns.values())
    assert all(abs(r.n / total - r.w) < 0.001 for r in turns.values())
    assert used.groupBy("source", "doc_id", "turn").count().where("count > 1").isEmpty()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_a_source_used_once_may_have_the_lowest_keys(spark):
    lowest = 14874  # its key for the second pass is in the first of the 65,536 ranges
    many = spark.range(lowest - 50, lowest + 50).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    key = mixing.order_key(F.col("doc_id"), F.lit(1).cast("long"), 0)
    assert many.where(F.shiftright(key, 48) == -32768).count() == 1
    used = mixing.mixing_plan(many).collect()
    assert sorted(r.doc_id for r in used) == list(range(lowest - 50, lowest + 50))


def test_licences(docs, rows, spark):
    found = {r.doc_id: r for r in licenses.license_report(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hits = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in hits]
        assert tuple(found[i])[1:6] == (len(words), len(hits), min(starts, default=None), max(starts, default=None),
                                        ",".join(sorted({b for _, b in hits})))


def _notices(text):
    """Labels and the best share of licence notices, by trying every diagonal."""
    words, labels, best = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()), set(), 0.0
    for notice, label in licenses.NOTICES.items():
        own = notice.split()
        pairs = {i: own[i:i + 2] for i in range(len(own) - 1) if max(map(len, own[i:i + 2])) >= 6}
        votes = {d: {i for i, pair in pairs.items() if i + d >= 0 and words[i + d:i + d + 2] == pair} for d in range(-len(own), len(words))}
        for d, mine in votes.items():
            near = {e: votes.get(e, set()) for e in range(d - 3, d + 4)}
            if mine and max(near, key=lambda e: (len(near[e]), -e)) == d:
                share = len(set().union(*near.values())) / len(pairs)
                if share >= 0.7:
                    labels.add(label)
                    best = max(best, share)
    return ",".join(sorted(labels)), best


def test_licence_notices(spark):
    pick, texts = random.Random(6), []
    for notice in [*licenses.NOTICES] * 6:
        words = notice.split()
        for _ in range(pick.randint(0, 8)):  # words that are added, lost, or repeated from the notice
            at = pick.randrange(len(words))
            words[at:at + pick.randint(0, 1)] = pick.choice([[], ["river"], words[:2]])
        texts.append(" ".join(["permission is"] * pick.choice([0, 1, 9, 80]) + ["Intro."] + words + words[:pick.randint(0, 9)]))
    mit = next(iter(licenses.NOTICES))
    texts += [mit, "permission is " + mit, "permission is " * 50 + mit]
    found = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        labels, score = _notices(texts[r.doc_id])
        if not r.n_base:
            assert (r.labels, r.score) == (labels, pytest.approx(score))
    assert {r.labels for r in found if r.doc_id >= len(texts) - 3} == {"mit"} and len({r.labels for r in found}) > 3


def test_secrets():
    import base64
    import json

    def part(tag, body):
        size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
        return bytes([tag]) + size + body

    # Made-up key and token, shaped like real ones but holding no secret.
    key = part(0x30, part(2, b"\0") + part(0x30, part(6, b"\x2a\x03")) + part(4, b"k" * 150))
    token = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=") + ".eyJhIjoxfQ.abc"
    encoded = base64.b64encode(key).decode()
    text = f"é Password = 'abcdefghijkl' secret: short AKIA{'A' * 14} {'0a' * 8} {encoded} {token} {encoded[:60]}"
    spans = secrets.find_secrets(text)
    assert [secrets.KINDS[s.order] for s in spans] == ["assign", "access", "hex", "key", "token"]
    assert text[spans[3].start:spans[3].end] == encoded.rstrip("=") + "=" * encoded.count("=")
    assert secrets.find_secrets("paſſword=abcdefghijklmnop") == []


def test_private_keys_in_strings_with_headers_and_wrapped():
    import base64
    import json

    def field(data):
        return len(data).to_bytes(4, "big") + data

    # Made-up keys, shaped like real ones but holding no secret.
    numbers = b"".join(b"\x02\x20" + bytes([i]) * 32 for i in range(1, 9))
    der = b"\x30\x82" + (len(numbers) + 3).to_bytes(2, "big") + b"\x02\x01\0" + numbers
    openssh = b"openssh-key-v1\0" + b"".join(map(field, (b"aes256-ctr", b"bcrypt", b"s" * 24))) + b"\0\0\0\1" + field(
        b"p" * 51) + field(b"k" * 160)

    def wrapped(data, width=64):
        text = base64.b64encode(data).decode()
        return "\n".join(text[i:i + width] for i in range(0, len(text), width))

    def armoured(body):
        return f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"

    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0A" * 16 + "\n\n"
    plain = armoured(wrapped(der))
    keys = [plain, json.dumps(plain)[1:-1], json.dumps(json.dumps(plain))[3:-3], plain.replace("\n", '\\n" +\n    "'),
            armoured("Comment: made up\n\n" + wrapped(der)), armoured(headers + wrapped(b"\x8f" * 160)),
            wrapped(der), wrapped(der, 76).replace("\n", "\r\n  "), json.dumps(wrapped(der))[1:-1], wrapped(openssh, 70)]
    for key in keys:
        for before, after in (("see ", "\nthe end"), ('{"key": "', '\\n", "id": 1}')):
            found = [s for s in secrets.find_secrets(before + key + after) if secrets.KINDS[s.order] == "key"]
            assert [(s.start, s.end) for s in found] == [(len(before), len(before) + len(key))], key
    for other in (armoured(wrapped(b"k" * 160)), armoured(headers + wrapped(b"\x8f" * 161)), wrapped(der[:-1]), wrapped(b"0" + der)):
        assert not [s for s in secrets.find_secrets(other) if secrets.KINDS[s.order] == "key"]


@pytest.mark.parametrize("sent", [200_000, 8])  # with 8, most words are joined
def test_language_model(docs, rows, sent, monkeypatch):
    def tokens(text):
        return [*(text or "").encode().lower().split(), b"\n"]

    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if not held[i] for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    models, train = [], language_model.train

    def remembered(training, lexicon, *more):
        models.append((lexicon, train(training, lexicon, *more)))
        return models[0][1]

    monkeypatch.setattr(language_model, "train", remembered)
    found = language_model.score_documents(docs, language_model.Settings(classes=12, sent_words=sent)).collect()
    lexicon, model = models[0]
    own = list(lexicon.number)[:lexicon.own]
    class_of = lambda w: own.index(w) if w in own else len(own) + zlib.crc32(w[-2:]) % (12 - len(own))
    # Within a class, words share by their counts; half a count is left for a word never seen, except where a word stands alone.
    sizes = [counts[w] + 0.5 for w in own] + [0.5 + sum(n + 0.5 for w, n in counts.items() if class_of(w) == k) for k in range(len(own), 12)]

    def log_probability(far, near, word):
        context = model.context[class_of(far)] * model.far + model.context[class_of(near)] * model.near
        scores = model.target @ context + model.bias
        k = class_of(word)
        return (scores[k] - math.log(np.exp(scores).sum())) / math.log(10) + math.log10((counts[word] + 0.5) / sizes[k])

    assert len(found) == len(rows) and len(own) > 1
    texts = {i: t for i, t, *_ in rows}
    for r in found:
        mine = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in mine)
        score = sum(log_probability(*x) for x in zip([b"\n", b"\n", *mine], [b"\n", *mine], mine))
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(mine), sum(counts[w] > 0 for w in mine), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.score, score, rel_tol=1e-4, abs_tol=1e-4)


def test_model_learns_and_is_normalised():
    pick = np.random.default_rng(0)
    near = pick.integers(0, 6, 60_000)
    word, far = (near + 1) % 6, pick.integers(0, 6, 60_000)
    shares = np.full(6, 1 / 6)
    settings = language_model.Settings(batch=512)
    model = language_model.Model.start(shares, 8, 0)
    language_model.Trainer(model, shares, settings).learn(far, near, word)
    model.normalised()
    every = np.arange(6)
    assert math.isclose(np.exp(model.log_probability(np.full(6, 2), np.full(6, 3), every)).sum(), 1, rel_tol=1e-4)
    assert model.log_probability(far[:100], near[:100], word[:100]).mean() > math.log(1 / 6) + 0.5


def test_empty_tables(spark, labels):
    docs = spark.createDataFrame([], SCHEMA)
    for found in (exact_dedup.find_duplicates(docs), exact_dedup.drop_duplicates(docs), simhash.near_duplicates(docs),
                  mixing.mixed_documents(docs), licenses.license_report(docs), secrets.secret_report(docs),
                  quality_rules.quality_report(docs, labels), language_model.score_documents(docs)):
        assert found.count() == 0
