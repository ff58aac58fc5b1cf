"""Tokenizer, token counts and page text: round trips, a second implementation, and held-out accuracy."""

import random
import time
from itertools import product

import pytest
from tokenizers import Tokenizer

from promptframe.llm import bpe, main_text, page_blocks, page_layouts, token_counts

PIECES = [" the", "'s", "'re", "  ", "\n", "12", "²", "é", "中文", "😀", "!!", "\x85", " ", "<|endoftext|>", "<|end", "word"]


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(bpe.tokenizer_file())


def test_encoding_equals_the_tokenizers_library(definition):
    own, other = bpe.Encoder(bpe.Vocabulary(definition)), Tokenizer.from_str(definition)
    decoder, pick = bpe.Decoder(own.vocabulary), random.Random(2)
    texts = ["".join(pick.choices(PIECES, k=pick.randint(0, 40))) for _ in range(1500)]
    texts += ["".join(pick.choices(letters, k=2000)) for letters in ("a", "ab", "thein", "中文字国", "=-", "ACGT")]
    for text in texts:
        ids = own.encode(text)
        assert ids == other.encode(text, add_special_tokens=False).ids
        assert decoder.decode(ids) == text


def test_documents_round_trip(spark, definition):
    docs = spark.createDataFrame([(1, "Hello  world"), (1, "Hello  world"), (2, None), (None, "x" * 999)], "doc_id long, text string")
    rows = bpe.decode_documents(bpe.encode_documents(docs, definition), definition).collect()
    assert sorted((r.text for r in rows)) == sorted(t or "" for _, t in docs.collect())
    assert bpe.round_trip_digests(docs.limit(0), definition).count() == 0


def test_counts_follow_edits(definition):
    encoder, pick = bpe.Encoder(bpe.Vocabulary(definition)), random.Random(3)
    for _ in range(300):
        text = "".join(pick.choices(PIECES, k=pick.choice([0, 3, 400])))
        tree = token_counts.CountTree(encoder, text)
        for _ in range(6):
            start = pick.randint(0, len(text))
            end, new = min(len(text), start + pick.choice([0, 1, 90])), "".join(pick.choices(PIECES, k=pick.randint(0, 3)))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.text() == text and tree.total == len(encoder.encode(text))


def test_masking_counts(spark, definition):
    # Made-up addresses.
    text = "word " * 500 + "write to ann@example.org or 10.0.0.1 " + "word " * 500
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    row, empty = token_counts.count_with_masking(docs, definition).orderBy("doc_id").collect()
    masked = text.replace("ann@example.org", "[email]").replace("10.0.0.1", "[address]")
    assert row.n_edits == 2 and row.n_tokens_masked == len(bpe.Encoder(bpe.Vocabulary(definition)).encode(masked))
    assert row.n_chars_encoded_again < 200 and tuple(empty)[1:] == (0, 0, 0, 0)


PAGE = """<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=/a>Home</a></ul></nav>
<div class="ad">Buy this now.</div><article><h1>A  &amp; B</h1><p><b>First line<br>goes on.<p>Second&nbsp;one.</p></article>
<div id="comments"><p>I liked the part about the river.</p></div><footer>&copy; Somebody</footer>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert rows[1].text == "A & B\n\nFirst line goes on.\n\nSecond one." and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == rows[3].text == ""
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("start", ["<body>", "<p>", "", "<img src=a>", "</head><body>"])
def test_a_head_may_lack_its_end(start):
    page = f"<html><head><meta charset=utf-8><title>No</title><style>p {{}}</style>\n{start}Shown text.<p>And more."
    assert [b.text for b in page_blocks.read_blocks(page)] == ["Shown text.", "And more."]


@pytest.mark.parametrize("part", ["<b>x<div>y</div>", "<div>z", "<div class=a><li>z</li>", "</i><b><p>z", "<td>z", "<a><b class=c{}><ul>z"])
def test_long_pages_take_time_in_proportion(part):
    # Made-up pages of a megabyte whose elements are never closed.
    page = "".join(part.format(i) for i in range((1 << 20) // len(part)))
    began = time.process_time()
    blocks = page_blocks.read_blocks(page, {"in div": 1.0})
    assert len(blocks) > 20_000 and time.process_time() - began < 30


def test_sums_over_elements_equal_their_features():
    pages = page_layouts.labelled_pages(list(page_layouts.FILLER), 50, 3)
    model = main_text.fit([page_blocks.read_blocks(p) for p in pages])
    for page in pages:
        listed, summed = page_blocks.read_blocks(page), page_blocks.read_blocks(page, model.weights)
        for a, b in zip(listed, summed, strict=True):
            gains = [x.around + sum(model.weights.get(f, 0.0) for f in x.features) for x in (a, b)]
            assert a.text == b.text and gains[0] == pytest.approx(gains[1])


def test_the_best_labels_are_found():
    pages = page_layouts.labelled_pages(list(page_layouts.FILLER), 60, 4)
    model = main_text.fit([page_blocks.read_blocks(p) for p in pages[:30]])
    for page in pages[30:]:
        blocks = page_blocks.read_blocks(page)[:9]
        gains = [sum(model.weights.get(f, 0.0) for f in b.features) for b in blocks]

        def score(labels):
            return sum(g for g, x in zip(gains, labels) if x) + sum(model.follow[a, b] for a, b in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=len(blocks)), key=score)
        assert score(list(map(int, model.choose(blocks)))) == pytest.approx(score(best))


def test_accuracy_on_unseen_layouts():
    texts = list(page_layouts.FILLER)
    model = main_text.fit([page_blocks.read_blocks(p) for p in page_layouts.labelled_pages(texts, 400, 1)])
    right = total = 0
    for page in page_layouts.labelled_pages(texts, 200, 2):
        blocks = page_blocks.read_blocks(page)
        right += sum(b.labelled == main for b, main in zip(blocks, model.choose(blocks)))
        total += len(blocks)
    assert right / total > 0.95
