"""Main text of web pages by the distribution of text over lines.

Markup is stripped first: every block element starts a line, character
references are decoded, and white space inside a line becomes one space. Each
line then has a weight, its text length without links; lines of menus, footers,
forms, adverts and other page furniture weigh nothing. Weights are summed over a
sliding window of lines. The main text lies around a surge, where the sums rise
above a threshold, and ends at the dive, where they fall to nothing. A page can have
several such stretches, as adverts and lists of links cut an article in pieces. The
one with most weight shows where the article is: all lines with weight in the same
part of the page are kept, however short. Where a page marks its article, lines inside
the mark weigh more and those outside less.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bankwatch.llm.tables import read

WINDOW_LINES = 3
#: Characters in a window at which the main text begins.
SURGE_CHARS = 80

#: Elements whose content is never text.
HIDDEN = frozenset({"script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "title", "textarea", "select"})
#: Of these, the ones that run to the end of the page when nothing closes them.
ENDLESS = frozenset({"script", "style", "title", "textarea"})
#: Elements that hold page furniture.
FURNITURE = frozenset({"nav", "footer", "aside", "form", "button", "menu", "dialog"})
ARTICLE = frozenset({"article", "main"})
#: Elements that divide a page into parts.
PARTS = ARTICLE | {"div", "section", "td", "center"}
#: Share of a stretch's weight that lies in the part it belongs to.
MOST = 0.7
#: Lines outside the marked article weigh so much less.
OUTSIDE = 0.1
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end on their own when a block begins or their parent ends.
LOOSE = frozenset({"p", "li", "dt", "dd", "option", "tr", "td", "th", "thead", "tbody", "tfoot"})
#: Words in class, id or role that name furniture.
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookie\w*|consent|notice\w*|alert|popup|modal|"
    r"newsletter|subscribe|subscription|comment\w*|disqus|respond|replies|sidebar\w*|side|widget\w*|menu\w*|nav\w*|"
    r"breadcrumb\w*|footer|header|masthead|share|sharing|social|related|recommend\w*|login|search|copyright|"
    r"complementary|contentinfo|navigation)(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comment\w*|disqus|respond|repl(?:y|ies))(?:$|[\s_-])", re.IGNORECASE)
#: Inside an article, a header is its headline.
HEADER_WORDS = re.compile(r"(?:^|(?<=[\s_-]))(?:header|masthead)(?=$|[\s_-])", re.IGNORECASE)
NOTICE = re.compile(r"(?:©|\(c\)\s|copyright\b|all rights reserved)", re.IGNORECASE)
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def lines_of(page: str) -> tuple[list[tuple[str, int, bool, bool, int]], list[int], set[int]]:
    """The page's text lines: text, characters in links, furniture, inside an article, part.

    Parts are numbered in page order, 0 for the page itself; also returned are the
    part that holds each of them, and those that mark an article.
    """
    lines: list[tuple[str, int, bool, bool, int]] = []
    holders, marked = [0], set()
    text: list[str] = []
    linked = 0
    stack: list[tuple[str, bool, bool, int]] = []  # element, furniture, article, part
    in_link = furniture = article = False
    place = 0

    def close_line() -> None:
        nonlocal linked
        if text:
            if line := " ".join(html.unescape("".join(text)).split()):
                lines.append((line, linked, furniture, article, place))
            text.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal furniture, article, place
        del stack[depth:]
        furniture, article, place = stack[-1][1:] if stack else (False, False, 0)

    at, end = 0, len(page)
    while at < end:
        tag = TOKEN.search(page, at)
        stop = tag.start() if tag else end
        if stop > at:
            text.append(page[at:stop])
            linked += (stop - at) * in_link
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                text.append(" ")
            continue
        close_line()
        if name in HIDDEN:
            if not closing and not attributes.endswith("/"):
                hidden_end = re.compile(f"</{name}\\s*>", re.IGNORECASE).search(page, at)
                at = hidden_end.end() if hidden_end else end if name in ENDLESS else at
        elif closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    leave(depth)
                    break
        elif name not in VOID:
            if stack and stack[-1][0] in LOOSE and (name == stack[-1][0] or stack[-1][0] == "p"):
                leave(len(stack) - 1)
            named = " ".join("".join(n) for n in NAMES.findall(attributes)) if "=" in attributes else ""
            # A header inside the article holds its headline.
            odd = name in FURNITURE or name == "header" and not article
            if named and name in ARTICLE:
                odd = bool(COMMENT_WORDS.search(named))
            elif named and name != "body":
                odd = odd or bool(FURNITURE_WORDS.search(HEADER_WORDS.sub("", named) if article else named))
            furniture, article = furniture or odd, article or name in ARTICLE
            if name in PARTS:
                holders.append(place)
                place = len(holders) - 1
                if name in ARTICLE:
                    marked.add(place)
            stack.append((name, furniture, article, place))
    close_line()
    return lines, holders, marked


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; an empty text if there is none."""
    lines, holders, marks = lines_of(page or "")
    marked = any(article and not odd for _, _, odd, article, _ in lines)
    weights = []
    for text, linked, odd, article, _ in lines:
        if article and not odd:
            weights.append(max(len(text), SURGE_CHARS))
        else:
            weight = 0 if odd or 2 * linked > len(text) or NOTICE.match(text) else len(text)
            weights.append(weight * OUTSIDE if marked else weight)
    # A stretch starts where weight sets in, and counts if a surge follows before the dive.
    stretches, begin, surged = [], None, False
    for i in range(len(lines) + 1):
        window = sum(weights[i : i + WINDOW_LINES])
        if begin is None and window and weights[i]:
            begin, surged = i, False
        surged = surged or window >= SURGE_CHARS
        if begin is not None and window == 0:
            if surged:
                stretches.append(range(begin, i))
            begin = None
    if not stretches:
        return ""
    main = max(stretches, key=lambda s: sum(weights[i] for i in s))

    def around(part: int) -> list[int]:
        """A part and all that hold it, from the inside out."""
        found = [part]
        while part:
            part = holders[part]
            found.append(part)
        return found

    held: dict[int, float] = {}
    for i in main:
        for part in around(lines[i][4]):
            held[part] = held.get(part, 0) + weights[i]
    # Parts inside others have higher numbers.
    home = max(part for part, weight in held.items() if weight >= MOST * held[0])
    home = max((part for part in around(home) if part in marks), default=home)
    chosen = range(len(lines)) if home else [i for s in stretches for i in s]
    inside = {part for part in {line[4] for line in lines} if home in around(part)}
    return "\n".join(lines[i][0] for i in chosen if weights[i] and lines[i][4] in inside)


def extract_pages(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace ``column`` by the page's main ``text`` and its length ``n_chars`` in code points.

    A null or empty page, or one without a stretch of text, has an empty text.
    Other columns stay; input columns named ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (column, "text", "n_chars")]
    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column(column)]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*kept, "text", "n_chars"],
            )

    return pages.select(*kept, column).mapInArrow(run, schema)


def extract_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_pages(read(spark, data_dir, "pages").select("page_id", "url", "html"))
