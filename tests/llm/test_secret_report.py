"""The secret report against a plain count, and time in proportion to the text."""

import base64
import hashlib
import re
import time

from promptframe.llm import secrets

SCHEMA = "doc_id long, text string, secrets string"
LOOKS = [("assign", r"(?ia:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(?P<value>[A-Za-z0-9+/_.=-]+)", 12),
         ("access", r"(?P<value>AKIA[A-Z0-9]+)", 18), ("hex", r"(?P<value>[0-9a-f]+)", 16)]


def plain_report(text):
    """Counts and digest of what looks like a secret, by one search for each look."""
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, look, least) in enumerate(LOOKS)
             for m in re.finditer(look, text or "") if len(m["value"]) >= least]
    listed = ",".join(span for _, _, span in sorted(found))
    return [sum(order == n for _, order, _ in found) for n in range(3)] + [hashlib.sha256(listed.encode()).hexdigest()]


def test_report_matches_a_plain_count(spark):
    # Made-up credentials, shaped like real ones but holding no secret.
    texts = [None, "", "no secret here", "password: abcdefghijkl", "API_KEY = 'abcdefghijk' apikey=abcdefghijkl",
             "😀 token=" + "0123456789abcdef" * 2, "AKIA" + "A" * 13, "xAKIA" + "B" * 40 + "lower", "f" * 15, "f" * 16 + "g" + "0" * 17,
             "secret=token=abcdefghijklm", "Token:password=aaaaaaaaaaaaaa", ("word " * 9 + "passwd=\"abcdefghijklmnop\" ") * 3000]
    rows = [(n, t, "clash") for n, t in enumerate(texts)] + [(3, texts[3], None), (None, texts[4], None)]
    got = secrets.secret_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    want = sorted(str([n, *plain_report(t)]) for n, t, _ in rows)
    assert sorted(str([r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256]) for r in got) == want
    assert {r.spans for r in got if r.doc_id == 3} == {"assign:0:22"}


def test_time_grows_with_the_text():
    """Lines that claim to begin a key longer than all that follows, and random lines."""
    claim = base64.b64encode(b"\x30\x84\x0f\xff\xff\xff\x02\x01\0" + bytes(range(39))).decode() + "\n"
    noise = base64.encodebytes(b"".join(hashlib.sha256(str(n).encode()).digest() for n in range(90_000))).decode()
    began = time.process_time()
    assert not [s for s in secrets.find_secrets(claim * 60_000 + noise) if secrets.KINDS[s.order] == "key"]
    assert time.process_time() - began < 20
