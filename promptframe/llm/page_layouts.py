"""Labelled pages for training: known texts laid out as sites commonly do.

Which blocks are the main text is known because each page is put together here.  The parts
around it carry the element and class names that sites use for them.
"""

from __future__ import annotations

import html
import random

from promptframe.llm.page_blocks import LABEL

#: Ways to wrap the main text.
MAIN = ("<article>", "<article class='post'>", "<main>", "<main><article>", "<div class='content'>", "<div id='main-content'>",
        "<div class='article-body'>", "<div class='entry-content'>", "<section class='story'>", "<div class='post-text'>", "<div>")
#: Parts that aren't main text: their wrapping, and whether they hold links, sentences or form fields.
OTHER = {
    "links": ("<nav>", "<nav class='menu'>", "<div class='navbar'>", "<ul class='menu'>", "<div class='breadcrumbs'>",
              "<aside class='sidebar'>", "<div id='sidebar'>", "<div class='related-posts'>", "<div class='share social'>",
              "<div class='tags'>", "<div class='pagination'>"),
    "text": ("<header>", "<header class='site-header'>", "<div class='ad'>", "<div class='ads'>", "<div class='advert'>",
             "<div class='advertisement'>", "<div class='banner'>", "<div class='sponsored promo'>", "<aside>", "<div class='notice'>",
             "<div class='cookie-notice'>", "<div id='cookie-banner' role='dialog'>", "<div class='alert'>",
             "<div class='newsletter subscribe'>", "<div class='disclaimer'>", "<div class='popup modal'>"),
    "comments": ("<section class='comments'>", "<div id='comments'>", "<ol class='comment-list'>", "<div class='comment'>",
                 "<div class='reader-comments'>", "<div class='replies'>", "<div class='discussion'>"),
    "form": ("<form>", "<form class='search'>", "<form id='contact-form'>", "<div class='login'><form>"),
    "last": ("<footer>", "<footer class='site-footer'>", "<div class='footer'>", "<div id='copyright'>", "<div class='legal'>"),
}
#: Text to fall back on when no sampled page has any.
FILLER = ("The morning train was late again.", "They walked along the river until the rain had stopped and the town was quiet.",
          "A short line", "Nobody had expected the letter, least of all the two sisters who had written it years before.")


def _closing(opening: str) -> str:
    tags = [part.split()[0].rstrip(">") for part in opening.split("<")[1:]]
    return "".join(f"</{tag}>" for tag in reversed(tags))


def _paragraph(text: str, pick: random.Random) -> str:
    text = html.escape(text)
    if pick.random() < 0.15:  # tags left open, as on many pages
        return f"<p><b>{text}<br>"
    if pick.random() < 0.1:
        half = len(text) // 2
        return f"<p>{text[:half]}<a href='/x'>{text[half:half + 9]}</a>{text[half + 9:]}</p>"
    return pick.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>",
                        "<h2>{}</h2>", "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>")).format(text)


def _part(kind: str, texts: list[str], pick: random.Random) -> str:
    opening = pick.choice(OTHER[kind])
    words = [html.escape(w) for w in pick.choice(texts).split()]
    if kind == "links":
        inside = "<ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in words[:pick.randint(2, 7)]) + "</ul>"
    elif kind == "form":
        inside = f"<label>{' '.join(words[:3])}</label><input><button>{words[0]}</button>"
    elif kind == "comments":
        inside = "".join(f"<div><b>{words[0]}</b><p>{html.escape(pick.choice(texts))}</p></div>" for _ in range(pick.randint(1, 4)))
    else:
        mark = "&copy; " if kind == "last" and pick.random() < 0.6 else ""
        inside = mark + " ".join(words[:pick.randint(3, 40)])
        inside = f"<p>{inside}</p>" if pick.random() < 0.4 else inside
    return opening + inside + _closing(opening)


def labelled_page(texts: list[str], pick: random.Random) -> str:
    """One page whose main text carries the label that ``read_blocks`` reads."""
    main = pick.choice(MAIN)
    body = [f"<h1>{html.escape(' '.join(pick.choice(texts).split()[:12]))}</h1>"] if pick.random() < 0.9 else []
    body += [_paragraph(pick.choice(texts), pick) for _ in range(pick.randint(1, 12))]
    marked = [block.replace(">", f" {LABEL}>", 1) for block in body]
    for kind in ("text", "comments", "form", "links"):
        if pick.random() < 0.12:  # inside the article's own element
            marked.insert(pick.randint(1, len(marked)), _part(kind, texts, pick))
    before = [_part(pick.choice(("links", "links", "text", "form")), texts, pick) for _ in range(pick.randint(0, 4))]
    after = [_part(pick.choice(("links", "text", "comments", "form", "last")), texts, pick) for _ in range(pick.randint(0, 4))]
    return "".join(["<html><body>", *before, main, *marked, _closing(main), *after, _part("last", texts, pick), "</body></html>"])


def labelled_pages(texts: list[str], count: int, seed: int = 0) -> list[str]:
    """``count`` pages made of the given texts and, where there are none, of some filler."""
    pick = random.Random(seed)
    return [labelled_page(texts or list(FILLER), pick) for _ in range(count)]
