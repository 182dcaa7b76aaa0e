"""Main text extraction from web pages using the line-block distribution method (based on Chen, 2010).

Stripping the markup produces one line per text block, with blank lines in place of layout tags and boilerplate.
Text lengths are summed over a sliding window of lines. The main text starts where that sum reaches a threshold
(``surge``) and ends where it drops to zero.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from branchbook.llm.workers import make_text_udf

# Matches a comment, a declaration, an element with non-text content, or a tag. Unclosed markup extends to the end of
# the page and nothing is matched twice, so the scan runs in linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range, so truncating to
# eight decodes to the same result.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = set(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre".split()
)
_TEXT_BLOCK_TAGS |= set("details summary table tbody td tfoot th thead tr ul".split())
_LAYOUT_TAGS = set("article body center div header html main section".split())
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)"
    r"(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share"
    r"|sidebar|social|sponsor[a-z]*|subscribe|widget)(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(frozen=True)
class LineBlockConfig:
    """Sliding window size in lines (``window``) and the character count at which a window is main text (``surge``).

    If no window reaches ``surge``, the page's densest window sets the threshold, so short articles are still kept.
    """

    window: int = 3
    surge: int = 120

    def main_text(self, page: str) -> str:
        """Return the page's main text blocks in document order, joined by line feeds."""
        lines = list(_strip_markup(page, gap=self.window))
        if not any(line.article or line.is_headline for line in lines) and (
            n_wrappers := _count_wrappers(page)
        ):
            lines = list(_strip_markup(page, gap=self.window, n_wrappers=n_wrappers))
        articles = _find_main_articles(lines)
        lines = [line if line.article in articles else _BLANK_LINE for line in lines]
        main_blocks = (
            line.text
            for span in self.spans([line.weight for line in lines])
            for line in lines[span]
        )
        return "\n".join(filter(None, main_blocks))

    def spans(self, weights: list[int]) -> Iterator[slice]:
        """Yield a slice for each run of non-empty windows that reaches the threshold, without leading blank lines."""
        prefix_sums = [0, *accumulate(weights + [0] * self.window)]
        window_sums = [
            prefix_sums[i + self.window] - prefix_sums[i] for i in range(len(weights))
        ]
        threshold = min(self.surge, max(window_sums, default=0))
        for has_text, group in groupby(
            range(len(window_sums)), lambda i: window_sums[i] > 0
        ):
            indices = list(group)
            if has_text and any(window_sums[i] >= threshold for i in indices):
                yield slice(next(i for i in indices if weights[i]), indices[-1] + 1)


def extract_main_text(
    pages: DataFrame,
    config: LineBlockConfig = LineBlockConfig(),
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with each page's main text, decoding character references and collapsing whitespace in each block.

    Pages are never truncated and may be malformed. A null page, or one without main text, yields an empty string.
    Rows are neither shuffled nor merged, and other columns pass through unless ``text_column`` overwrites one.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        pages = batch.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [config.main_text(page.decode(errors="replace")) for page in pages],
            pa.string(),
        )

    return pages.withColumn(
        text_column,
        make_text_udf(pages.sparkSession, extract_batch, "STRING")(html_column),
    )


class _Line(NamedTuple):
    """A text block. ``weight`` counts the characters outside links, which distinguishes prose from menus."""

    text: str = ""
    weight: int = 0
    article: int = 0
    is_headline: bool = False


class _Scope(NamedTuple):
    """An open element and the parser state for the text inside it.

    ``n_marks`` counts the enclosing elements that look like boilerplate, and is infinite inside definite boilerplate.
    ``article`` is the content start offset of the nearest enclosing article or main element, or 0 if there is none.
    """

    tag: str = ""
    n_marks: float = 0
    article: int = 0
    in_headline: bool = False
    in_link: bool = False


_BLANK_LINE = _Line()


def _count_wrappers(page: str) -> float:
    """Return the minimum number of boilerplate-like elements enclosing an article's headline.

    If the page has no other article or headline, these elements are only layout wrappers.
    """
    depths = (
        next_scope.n_marks
        for _, _, tag, next_scope in _iter_text_segments(page)
        if tag == "h1" and next_scope.article
    )
    return min(filter(math.isfinite, depths), default=0)


def _find_main_articles(lines: list[_Line]) -> set[int]:
    """Return the offsets of the articles to search for main text, where 0 means text outside any article.

    Multiple articles are treated as teasers or comments if the text outside them is longer and has the only headline.
    """
    weights = Counter()
    for line in lines:
        weights[line.article] += line.weight
    articles = set(weights) - {0}
    with_headline = {line.article for line in lines if line.is_headline}
    longest = max(articles, key=weights.get, default=0)
    if with_headline == {0} and len(articles) > 1 and weights[0] > weights[longest]:
        return {0}
    return (with_headline & articles if longest in with_headline else articles) or {0}


def _strip_markup(page: str, gap: int, n_wrappers: float = 0) -> Iterator[_Line]:
    """Yield the page's lines. Outside articles, a layout tag emits one blank line and boilerplate emits ``gap``."""
    fragments = []
    n_link_chars = 0
    text_scope = _Scope()
    for text, scope, tag, next_scope in _iter_text_segments(page):
        if text and scope.n_marks <= n_wrappers:
            fragments.append(
                text := html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            )
            n_link_chars += scope.in_link and len("".join(text.split()))
            text_scope = scope
        if (
            tag
            and tag not in _TEXT_BLOCK_TAGS
            and tag not in _LAYOUT_TAGS
            and tag not in _BOILERPLATE_TAGS
        ):
            continue
        if words := "".join(fragments).split():
            n_plain_chars = sum(map(len, words)) - n_link_chars
            is_menu = n_plain_chars < n_link_chars / 4 and not text_scope.article
            yield (
                _BLANK_LINE
                if is_menu
                else _Line(
                    " ".join(words),
                    max(n_plain_chars, 1),
                    text_scope.article,
                    text_scope.in_headline,
                )
            )
        fragments, n_link_chars = [], 0
        if not (scope.article or next_scope.article):
            yield from [_BLANK_LINE] * (
                gap
                if scope.n_marks <= n_wrappers < next_scope.n_marks
                else tag in _LAYOUT_TAGS
            )


def _iter_text_segments(page: str) -> Iterator[tuple[str, _Scope, str, _Scope]]:
    """Yield each text segment with its scope, the next tag and the scope after that tag. The final tag is empty."""
    stack = [_Scope()]
    open_counts = Counter()
    offset = 0
    for markup in _MARKUP.finditer(page):
        _, is_end_tag, tag, attributes = markup.groups()
        tag, scope = (tag or "!").lower(), stack[-1]
        if is_end_tag and open_counts[tag]:
            while True:
                closed_tag = stack.pop().tag
                open_counts[closed_tag] -= 1
                if closed_tag == tag:
                    break
        elif attributes is not None and not is_end_tag:
            # These tags implicitly close an open element of the same type, whose end tag may be omitted.
            if tag == scope.tag and tag in ("p", "li", "td", "dd", "a"):
                open_counts[stack.pop().tag] -= 1
            if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
                stack.append(
                    _enter_scope(stack[-1], tag, attributes.lower(), markup.end())
                )
                open_counts[tag] += 1
        yield page[offset : markup.start()], scope, tag, stack[-1]
        offset = markup.end()
    yield page[offset:], stack[-1], "", stack[-1]


def _enter_scope(parent: _Scope, tag: str, attributes: str, start: int) -> _Scope:
    attrs = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    # Treat the main element as content even inside a form or a page-wide wrapper.
    if tag == "main" or attrs.get("role") == "main":
        return _Scope(tag, math.inf if is_hidden else 0, start)
    boilerplate_depth = parent.n_marks
    if is_hidden or tag in _NON_TEXT_TAGS or (tag == "header" and not parent.article):
        boilerplate_depth = math.inf
    elif tag in _BOILERPLATE_TAGS:
        boilerplate_depth += 1 if tag == "form" else math.inf
    # Classes on html and body describe the page layout (e.g. "left-sidebar") and do not indicate boilerplate.
    elif tag not in ("html", "body"):
        boilerplate_depth += bool(
            _BOILERPLATE_NAME.search(names)
            or (not parent.article and _HEADER_NAME.search(names))
        )
    in_link = parent.in_link or (tag == "a" and "href" in attrs)
    return _Scope(
        tag,
        boilerplate_depth,
        start if tag == "article" else parent.article,
        parent.in_headline or tag == "h1",
        in_link,
    )
