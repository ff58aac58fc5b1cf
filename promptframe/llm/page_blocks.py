"""Split web pages into blocks of text and describe each block."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements whose start and end part one block of text from the next.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html iframe label legend li main menu nav ol optgroup
option p pre search section select summary table tbody td textarea tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
HIDDEN_TAGS = frozenset("head noscript script style svg template title".split())
#: Elements that can stand in a page's head; any other, or text, ends a head without an end tag.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: A start tag ends these open elements of the same kind.
ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
HOLDS_LISTS = frozenset("ul ol menu dl table select".split())
LABEL = "data-main-text"


@dataclass
class Block:
    """A block's text with its features, and what the elements around it speak for main text."""

    text: str
    features: list[str]
    labelled: bool = False
    around: float = 0.0


@dataclass
class _Open:
    """An element that is open, with the sums over it and all elements around it."""

    tag: str
    features: list[str]
    gain: float
    labelled: bool


class _Reader(HTMLParser):
    """Reads a page in time that grows with its length only, however deeply its elements are nested.

    The features of all open elements are counted, and each open element knows the sum of the ``weights`` of
    these, so no block has to look through the elements around it.
    """

    def __init__(self, weights: dict[str, float] | None) -> None:
        super().__init__(convert_charrefs=True)
        self.weights = weights
        self.open = [_Open("", [], 0.0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.block_places: list[int] = []
        self.hidden = 0
        self.around: Counter = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.block: Block | None = None
        self.own = "none"

    def flush(self) -> None:
        """End the block that is being read."""
        text = " ".join("".join(self.pieces).split())
        if text and self.block is not None:
            self.block.text = text
            self.block.features += describe(text, self.own, self.linked)
            self.blocks.append(self.block)
        self.pieces, self.linked, self.block = [], 0, None

    def _enter(self, tag: str, names: set[str], labelled: bool) -> None:
        features = [f"named {name}" for name in sorted(names)]
        if tag in BLOCK_TAGS:
            self.block_places.append(len(self.open))
            if tag not in ("html", "body"):
                features.append(f"in {tag}")
        self.places[tag].append(len(self.open))
        self.hidden += tag in HIDDEN_TAGS
        last, gain = self.open[-1], 0.0
        for f in features:
            if self.weights and not self.around[f]:
                gain += self.weights.get(f, 0.0)
            self.around[f] += 1
        self.open.append(_Open(tag, features, last.gain + gain, last.labelled or labelled))

    def _leave(self, at: int) -> None:
        """Close the element at a place and all within it."""
        while len(self.open) > at:
            element = self.open.pop()
            self.places[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self.block_places.pop()
            self.hidden -= element.tag in HIDDEN_TAGS
            for f in element.features:
                self.around[f] -= 1
                if not self.around[f]:
                    del self.around[f]

    def _last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of some kinds, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self._leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag in BLOCK_TAGS:
            self.flush()
            ended = self._last({"p", *ENDS_SAME.get(tag, ())})
            kept = self._last(HOLDS_LISTS) if tag in ENDS_SAME else self.block_places[-1] if self.block_places else 0
            if ended and ended >= kept:
                self._leave(ended)
        if tag in VOID_TAGS:
            self.pieces.append(" ")
            return
        given = dict(attrs)
        names = " ".join(filter(None, (given.get("class"), given.get("id"), given.get("role"))))
        split = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
        self._enter(tag, set(split), LABEL in given)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        if self.places.get(tag):
            self._leave(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.hidden:
            return
        self.pieces.append(data)
        if data.strip():
            if self.block is None:
                last = self.open[-1]
                self.block = Block("", [] if self.weights is not None else sorted(self.around), last.labelled, last.gain)
                self.own = self.open[self.block_places[-1]].tag if self.block_places else "none"
            if self.places["a"]:
                self.linked += len(data)


def read_blocks(html: str, weights: dict[str, float] | None = None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space tidied.

    Without ``weights``, each block lists the features of the elements around it; with them, it has their sum.
    """
    reader = _Reader(weights)
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def describe(text: str, own: str, linked: int) -> list[str]:
    """Features of a block's own element and of what its text looks like."""
    words = len(text.split())
    size = next(name for most, name in ((2, "tiny"), (9, "short"), (24, "medium"), (1 << 60, "long")) if words <= most)
    share = linked / len(text)
    links = "no" if share == 0 else "some" if share < 0.5 else "mostly"
    ends = "stop" if text[-1] in ".!?:;\"”»…" else "open"
    return ["any", f"tag {own}", f"size {size}", f"links {links}", f"ends {ends}", f"links {links} size {size}",
            *(["mark"] if text[0] in "©®|»›" else [])]
