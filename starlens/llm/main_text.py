"""Extract the main text of web pages by scoring the containers of their paragraphs.

Every paragraph passes points for its length and its commas on to the elements around it, fewer the
farther away they are. An element's points are discounted by its link density. The best element, or the
article around it, is kept together with siblings that score well enough. Headings, paragraphs and bare text beside
it are judged by their own length and links. Menus, headers, footers, sidebars, notices, adverts, forms, comments and
everything that is not text are left out before scoring, unless such an element turns out to hold the article.

Null and empty pages, and pages without text, give an empty text. Broken markup is read as far as it goes:
missing end tags are implied, stray ones ignored, and an unfinished tag at the end is dropped. Pages may have any
length; a task holds one at a time. Repeated rows are pages of their own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starlens.llm.tables import corpus_table

#: Elements whose content is not markup or not text.
UNREAD = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math|iframe|object|select|noscript|template)\b[^>]*/>"
    r"|<(script|style|noscript|template|textarea|svg|math|iframe|object|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[a-zA-Z/!?][^>]*(?:>|\Z)""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Words in class, id or role that mark an element as no part of the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notice|popup|modal"
    r"|newsletter|subscribe|comments?|respond|disqus|replies|sidebar|aside|menu|nav(?:igation|bar)?|breadcrumbs?|footer"
    r"|header|masthead|toolbar|share|sharing|social|related|recommended|pagination|pager|login|search|widget"
    r"|contentinfo|complementary)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that tell what an element has beside it, not what it is.
OTHERS_NAMES = re.compile(r"(?<![\w-])(?:has|with|no|without)[_-][\w-]+", re.IGNORECASE)
#: Names that page builders also give to the parts of an article.
PART_NAMES = re.compile(r"(?:^|[\s_-])widget(?=$|[\s_-])", re.IGNORECASE)
#: Names of the header of an article, not of the page.
OWN_HEADER = re.compile(r"(?:^|[\s_-])(?:entry|post|article|story)[_-]header(?=$|[\s_-])", re.IGNORECASE)
TITLE_TAGS = {"h1", "h2"}
#: Asides that are often longer than the article.
WORDY_NAMES = re.compile(
    r"comment|respond|disqus|replies|cookie|consent|notice|footer|contentinfo|sponsor|promo|(?:^|[\s_-])(?:ads?|advert)",
    re.IGNORECASE,
)
WORDY_TAGS = {"footer", "aside", "nav", "dialog"}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "label", "fieldset"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
PARAGRAPH_TAGS = {"p", "pre", "blockquote", "td", "th", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption"}
BLOCK_TAGS = PARAGRAPH_TAGS | ASIDE_TAGS | {
    "address", "article", "body", "center", "details", "div", "dl", "figure", "hr", "html", "main", "ol", "section",
    "summary", "table", "tbody", "tfoot", "thead", "tr", "ul", "caption",
}
ARTICLE_TAGS = {"article", "main"}
#: Start tags that end an open element of the given kinds.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SIBLING_SHARE = 0.2
#: A text of fewer letters is no paragraph of an article by itself.
PARAGRAPH_LETTERS = 25
#: Paragraphs beside the best element may have links from this length on.
LINKED_LETTERS = 80


class _Element:
    __slots__ = ("tag", "parent", "aside", "points", "letters", "linked", "order")

    def __init__(self, tag: str, parent: _Element | None, aside: bool, order: int) -> None:
        self.tag, self.parent, self.aside, self.order = tag, parent, aside, order
        self.points = self.letters = self.linked = 0.0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.letters) if self.letters else 0.0

    def inside(self, other: _Element) -> bool:
        at: _Element | None = self
        while at is not None and at is not other:
            at = at.parent
        return at is other


def _article(element: _Element | None) -> _Element | None:
    """The innermost article tag around an element."""
    while element is not None and element.tag not in ARTICLE_TAGS:
        element = element.parent
    return element


def _blocks(page: str, spared: frozenset[int] = frozenset()) -> tuple[list[tuple[_Element, str, int]], frozenset[int]]:
    """(element, text, linked letters) of every block outside asides, in page order; scores the elements on the way.

    Also returns the asides that seem to hold the article, by their order in the page. Those in ``spared`` are
    read like other elements.
    """
    root = _Element("html", None, False, 0)
    stack, blocks = [root], []
    marked: list[_Element] = []
    hidden: dict[int, int] = {}
    skipped: list[str] = []
    wordy: dict[int, bool] = {}
    parts_only: set[int] = set()
    headers: set[int] = set()
    all_hidden = in_parts = 0
    parts: list[str] = []
    linked = links = made = 0

    def close_block() -> None:
        nonlocal linked, all_hidden, in_parts
        if skipped:
            size = len(" ".join("".join(skipped).split()))
            skipped.clear()
            if size >= PARAGRAPH_LETTERS:
                all_hidden += size
                in_parts += size if all(element.order in parts_only for element in marked) else 0
                for element in marked:
                    hidden[element.order] = hidden.get(element.order, 0) + size
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        share, linked = linked, 0
        at: _Element | None = next(e for e in reversed(stack) if e.tag in BLOCK_TAGS)
        if not text or stack[-1].aside:
            return
        blocks.append((at, text, min(share, len(text))))
        points = (len(text) >= PARAGRAPH_LETTERS) + text.count(",") + min(len(text) / 100, 3)
        if at.tag in PARAGRAPH_TAGS and at.parent is not None:
            at.letters += len(text)
            at.linked += min(share, len(text))
            at = at.parent
        level = 1
        while at is not None:
            at.points += points / level
            at.letters += len(text)
            at.linked += min(share, len(text))
            level += 1
            at = at.parent

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].aside:
            parts.append(text)
            linked += len(text) if links else 0
        elif text and not links:
            skipped.append(text)

    def pop_to(index: int) -> None:
        nonlocal links
        links -= sum(e.tag == "a" for e in stack[index:])
        while marked and marked[-1].order >= stack[index].order:
            marked.pop()
        del stack[index:]

    page = UNREAD.sub(" ", page)
    at = 0
    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            add(" ")
        if name in BLOCK_TAGS:
            close_block()
        if not name or name in VOID_TAGS:
            continue
        if tag[1]:
            found = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if found:
                pop_to(found)
            continue
        ends = IMPLIED_ENDS.get(name, set()) | ({"p"} if name in BLOCK_TAGS else set())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                pop_to(i)
                break
            if stack[i].tag in BLOCK_TAGS:
                break
        names = " ".join(filter(None, (x for found in NAMES.findall(tag[3]) for x in found))) if tag[3] else ""
        made += 1
        own = name in ASIDE_TAGS or bool(
            names and name not in ("html", "body") and ASIDE_NAMES.search(OTHERS_NAMES.sub(" ", names))
        )
        own = own and made not in spared
        # The title in an article's own header stays; what else such a header holds goes.
        is_title = name in TITLE_TAGS and len(marked) == 1 and marked[0].order in headers
        stack.append(_Element(name, stack[-1], (stack[-1].aside or own) and not is_title, made))
        if own:
            marked.append(stack[-1])
            wordy[made] = name in WORDY_TAGS or bool(WORDY_NAMES.search(OTHERS_NAMES.sub(" ", names)))
            if (name == "header" and _article(stack[-2])) or OWN_HEADER.search(names):
                headers.add(made)
            if name not in ASIDE_TAGS and not ASIDE_NAMES.search(PART_NAMES.sub(" ", OTHERS_NAMES.sub(" ", names))):
                parts_only.add(made)
        links += name == "a"
    add(page[at:])
    close_block()
    shown = sum(len(text) - share for _, text, share in blocks if len(text) >= PARAGRAPH_LETTERS)
    most = (shown + all_hidden) / 2
    if hidden and any(_article(element) for element, _, _ in blocks):
        return blocks, frozenset()
    if in_parts > most:
        return blocks, frozenset(parts_only)
    return blocks, frozenset(i for i, size in hidden.items() if size > most and not (blocks and wordy[i]))


def _stands_alone(text: str, linked: float) -> bool:
    """Whether a paragraph or heading beside the article belongs to it."""
    return 2 * linked < len(text) if len(text) >= LINKED_LETTERS else not linked


def main_text(page: str | None) -> str:
    """The blocks of the page's article, one per line, with white space inside a block as single spaces."""
    blocks, spared = _blocks(page or "")
    if spared:
        blocks, _ = _blocks(page or "", spared)
    if not blocks:
        return ""
    elements = {}
    for element, _, _ in blocks:
        at = element
        while at is not None and id(at) not in elements:
            elements[id(at)] = at
            at = at.parent
    best = max(elements.values(), key=lambda e: (e.score(), -e.order))
    article = _article(best)
    marked = article is not None
    best = article or best
    least = best.score() * SIBLING_SHARE
    while not marked and best.parent is not None and best.parent.letters == best.letters:
        best = best.parent  # a wrapper with no other text
    kept = [best]
    if best.tag != "main":
        kept += [
            e
            for e in elements.values()
            if e.parent is best.parent and e is not best and e.parent is not None and e.score() >= least and e.letters > 2 * e.linked
        ]

    def beside(element: _Element) -> bool:
        """Whether the block is a paragraph, heading or bare text next to the best element."""
        near = element.parent if element.tag in PARAGRAPH_TAGS else element
        return not marked and near is not None and near is best.parent

    return "\n".join(
        text
        for element, text, linked in blocks
        if any(element.inside(k) for k in kept) or (beside(element) and _stands_alone(text, linked))
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            sizes = pa.array([*map(len, texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, sizes], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(corpus_table(spark, tables_dir, "pages"))
