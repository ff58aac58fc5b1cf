"""Prompt building as native column expressions.

Everything here returns a ``Column``: prompts are concatenations of literals
and row values, so Spark compiles them into the scan's generated code and no
row leaves the JVM until the model call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptframe.functions.text import strip

# Reply instructions chosen by rating; both end in a space.
APOLOGY_INSTRUCTION = "Write an apology that offers a discount, in reply to this negative online review: "
THANKS_INSTRUCTION = "Write a thank-you message in reply to this positive online review: "
# Lead-in before the customer's name (starts with a comma and two spaces).
NAME_LEAD_IN = ",  customer name:"

RATING_THRESHOLD = 3
PROMPT_CAP = 1000

_RATING_TEXT = r"^[+-]?[0-9]+$"


def rating(label: Column) -> Column:
    """The label read as a rating: outer white space removed, optional sign and ASCII digits, 32-bit.

    Anything else (decimals, words, full-width digits, overflow, NULL) is NULL.
    """
    text = strip(label.cast("string"))
    return F.when(text.rlike(_RATING_TEXT), text.try_cast("int"))


def without_zero_decimals(label: Column) -> Column:
    """A label without outer white space and, after a whole number, without a point and zeros."""
    return F.regexp_replace(strip(label), r"^([+-]?[0-9]+)\.0+$", "$1")


def rating_route(r: Column, threshold: int = RATING_THRESHOLD) -> Column:
    """'apology' below the threshold, 'thanks' otherwise, NULL for no rating."""
    return F.when(r < F.lit(threshold), F.lit("apology")).when(r >= F.lit(threshold), F.lit("thanks"))


def route_instruction(route: Column) -> Column:
    return (F.when(route == F.lit("apology"), F.lit(APOLOGY_INSTRUCTION))
            .when(route == F.lit("thanks"), F.lit(THANKS_INSTRUCTION)))


def template(*parts: Column | str, sep: str = " ") -> Column:
    """Join literal strings and columns with ``sep``; NULL if any column is NULL.

    Values are inserted verbatim, so ``{}``, ``%s`` and quotes in them stay as
    they are.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    out: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            out.append(F.lit(sep))
        out.append(c)
    return F.concat(*out)


def review_prompt(route: Column, text: Column, name: Column) -> Column:
    """Instruction, review text, name lead-in and name, joined by single spaces."""
    return template(route_instruction(route), text, F.lit(NAME_LEAD_IN), name)


def clean_prompt(p: Column) -> Column:
    """Delete line feeds, halve pairs of spaces in one left-to-right pass, commas to spaces."""
    no_lf = F.replace(p, F.lit("\n"), F.lit(""))
    halved = F.replace(no_lf, F.lit("  "), F.lit(" "))
    return F.replace(halved, F.lit(","), F.lit(" "))


def cap(p: Column, n: int = PROMPT_CAP) -> Column:
    """The first ``n`` Unicode code points."""
    return F.substring(p, 1, n)


def capped_review_prompt(route: Column, text: Column, name: Column, n: int = PROMPT_CAP) -> Column:
    """Cleaned prompt of at most ``n`` code points that keeps the name lead-in and name.

    The plain cut (``cap(clean_prompt(review_prompt(...)))``) drops the name
    when the review is long, since the name comes last; this variant shortens
    the review text instead.  Equal to the plain cut when nothing is cut.
    """
    head = clean_prompt(template(route_instruction(route), text))
    tail = clean_prompt(F.concat(F.lit(" "), template(F.lit(NAME_LEAD_IN), name)))
    room = F.greatest(F.lit(n) - F.char_length(tail), F.lit(0))
    whole = clean_prompt(review_prompt(route, text, name))
    return F.when(F.char_length(whole) <= F.lit(n), whole).otherwise(
        cap(F.concat(F.substring(head, F.lit(1), room), tail), n))


def scrub_delimiter(c: Column, delimiter: str = ",") -> Column:
    """Replace each delimiter character with one space."""
    return F.replace(c, F.lit(delimiter), F.lit(" "))


# A reply's first block fenced by three backticks; an optional language tag
# runs up to the end of the opening line.
_FENCED = r"(?s)```(?:[A-Za-z0-9_+#.-]*[ \t]*\r?\n)?(.*?)```"


def strip_code_fence(reply: Column) -> Column:
    """The body of the first fenced block without its language tag, else the whole reply."""
    has_block = reply.rlike(r"(?s)```.*?```")
    return F.when(has_block, F.regexp_extract(reply, _FENCED, 1)).otherwise(reply)


def sql_of_reply(reply: Column) -> Column:
    """SQL text drafted in a reply: fence removed, trimmed, one final semicolon dropped, trimmed."""
    body = strip(strip_code_fence(reply))
    return strip(F.regexp_replace(body, r";\z", ""))


def render_lines(columns: Sequence[str], sep: str = " | ", null_text: str = "NULL") -> Column:
    """One text line of the listed columns of a row, every value present."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in columns])


def header_line(columns: Sequence[str], sep: str = " | ") -> str:
    return sep.join(columns)
