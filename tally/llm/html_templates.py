"""Main text of web pages: what a site repeats on its pages is removed.

The element subtrees of every page are hashed and counted per host in Spark.  A
subtree that recurs on many different pages of its host is the site's template,
not the page's text, and is deleted.  What is on one page only is judged by tags, roles and
names: scripts, forms, menus, adverts, reader comments and the like go too, but never
an element that holds the article.  The rest of the article, or of the body where no
article is marked, is the main text.

Pages with the same text count once, so copies of an article do not turn it into
template.  A few different pages are enough on a host of any size.  Several pages may
quote one passage, though: what recurs between an article's own text stays, unless a
large share of the host's pages has it.  Within a marked article only containers are
deleted as template, never its paragraphs and headings.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.text import map_batches
from tally.session import stored

#: A subtree recurs if it is on so many different pages of its host.
LEAST_PAGES = 5
#: Between an article's own text, what recurs is template only on this share of the host's pages.
CONTAINER_SHARE = 0.2
PARAGRAPH_SHARE = 0.5

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*"|'[^']*'|["'])*+)>?|<[!?/][^>]*>?""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden|itemprop)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary address".split())
CONTAINERS = set("html body article main section div header footer nav aside ul ol dl table thead tbody tfoot tr "
                 "figure form fieldset details dialog menu center hgroup search option legend".split())
#: Elements whose open predecessor of the same kind ends where they begin.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"tr", "td", "th"}, "option": {"option"}}
LISTS = {"table", "ul", "ol", "dl"}
NEVER_SHOWN = RAW | set("head template".split())
NEVER_TEXT = NEVER_SHOWN | set("nav footer aside button select svg canvas object audio video dialog menu "
                       "search math map".split())
NEVER_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar "
                  "toolbar".split())
NEVER_NAMES = set("ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie "
                  "cookies consent gdpr notice alert popup modal overlay menu nav navbar navigation breadcrumb "
                  "breadcrumbs pagination pager sidebar footer masthead topbar toolbar comment comments disqus replies "
                  "respond reactions share sharing social related recommended newsletter subscribe subscription "
                  "signup login skip".split())
#: Words that a name may have beside those; with any other word it says something else, as ``has-sidebar`` does.
LAYOUT_NAMES = set("site page main global mobile desktop sticky fixed top bottom left right primary secondary inner outer "
                   "wrap wrapper container box bar block area section widget widgets list item items row column panel slot "
                   "unit header body title text link links button buttons icons form posts articles stories message "
                   "1 2 3 4 5".split())


@dataclass
class Element:
    tag: str
    parent: int
    start: int
    dropped: bool
    in_article: bool
    is_article: bool
    named: bool = False
    end: int = -1
    last: int = -1


@dataclass
class Page:
    """Elements in order of their start, and stretches of text with the number of their block."""

    elements: list[Element] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    def dropped(self) -> list[Element]:
        """The outermost dropped elements."""
        return [e for e in self.elements if e.dropped and (e.parent < 0 or not self.elements[e.parent].dropped)]


def _names_no_text(name: str) -> bool:
    """Whether a class or id as a whole names something other than text."""
    words = set(re.split(r"[^a-z0-9]+", name)) - {""}
    return bool(words & NEVER_NAMES) and words <= NEVER_NAMES | LAYOUT_NAMES


def _judge(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element is no text, is none by its name unless it holds the article, and is an article."""
    drop = tag in NEVER_TEXT or tag == "header" and not in_article
    if not attributes.strip() or tag in ("html", "body"):
        return drop, tag == "form", tag in ("article", "main")
    found = {k.lower(): (v or "").strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
    role = found.get("role", "")
    hidden = ("hidden" in found or found.get("aria-hidden") == "true"
              or "display:none" in found.get("style", "").replace(" ", ""))
    names = f"{found.get('class', '')} {found.get('id', '')}".split()
    return (drop or hidden or role in NEVER_ROLES, tag == "form" or any(map(_names_no_text, names)),
            tag in ("article", "main") or role in ("main", "article") or found.get("itemprop") == "articlebody")


def _drop(elements: list[Element]) -> None:
    """Mark what is no text with all in it; an element named so stays if all articles are in it."""
    articles = [e.is_article and not e.named and not e.dropped for e in elements]
    if any(a and e.tag == "article" for a, e in zip(articles, elements)):
        articles = [a and e.tag == "article" for a, e in zip(articles, elements)]
    before = [0, *accumulate(articles)]
    for i, e in enumerate(elements):
        if e.named:
            stays = before[-1] == 0 if e.is_article else 0 < before[e.last] - before[i] == before[-1]
            e.dropped = e.dropped or not stays
        e.dropped = e.dropped or e.parent >= 0 and elements[e.parent].dropped


def parse(source: str) -> Page:
    """Elements and texts of a page; missing and misplaced end tags are tolerated."""
    page, stack, block, at = Page(), [], 0, 0
    elements, texts, blocks = page.elements, page.texts, page.blocks

    def close(depth: int) -> None:
        while len(stack) > depth:
            ended = elements[stack.pop()]
            ended.end, ended.last = len(texts), len(elements)

    def say(text: str) -> None:
        if text:
            texts.append(text)
            blocks.append(block)

    while (m := TAG.search(source, at)):
        say(source[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        is_block = tag in PARAGRAPHS or tag in CONTAINERS
        block += is_block
        if tag in VOID:
            if tag in ("br", "hr"):
                say(" ")
            continue
        if m[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if elements[stack[depth]].tag == tag:
                    close(depth)
                    break
                if tag not in CONTAINERS and elements[stack[depth]].tag in CONTAINERS:
                    break
            continue
        ends = CLOSES.get(tag, ()) if tag in CLOSES else {"p"} if is_block else ()
        for depth in range(len(stack) - 1, -1, -1) if ends else ():
            if elements[stack[depth]].tag in ends:
                close(depth)
                break
            if elements[stack[depth]].tag in CONTAINERS and elements[stack[depth]].tag != "tr":
                break
        above = elements[stack[-1]] if stack else None
        inside = bool(above and (above.in_article or above.is_article))
        drop, named, article = _judge(tag, m[3], inside)
        elements.append(Element(tag, stack[-1] if stack else -1, len(texts), drop, inside, article, named))
        stack.append(len(elements) - 1)
        if tag in RAW:
            stop = re.compile(f"</{re.escape(tag)}\\b", re.I).search(source, at)
            at = stop.start() if stop else len(source)
    say(source[at:])
    close(0)
    _drop(elements)
    return page


#: Base and modulus of the running sums.
BASE, PRIME = 0x1B873593CC9E2D51, 2**61 - 1


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def subtrees(page: Page) -> dict[int, int]:
    """Hash of each element subtree with text, by element number, whatever the element is named.

    Articles are no template as a whole, and neither are the paragraphs in them.  A subtree's hash comes
    from running sums over the hashes of its texts, so each text is read once however deep it lies.
    """
    pieces = [" ".join(text.split()) for text in page.texts]
    for e in page.elements:
        if e.tag in NEVER_SHOWN and (e.parent < 0 or page.elements[e.parent].tag not in NEVER_SHOWN):
            pieces[e.start:e.end] = [""] * (e.end - e.start)
    sums, powers = [0], [1]
    for piece in pieces:
        sums.append((sums[-1] * BASE + _digest(piece)) % PRIME if piece else sums[-1])
        powers.append(powers[-1] * BASE % PRIME if piece else powers[-1])
    inverse = pow(BASE, -1, PRIME)
    undo = list(accumulate((inverse if p else 1 for p in pieces), lambda a, b: a * b % PRIME, initial=1))
    found = {}
    for i, e in enumerate(page.elements):
        if e.is_article or e.tag in ("html", "body", "head"):
            continue
        if e.tag in CONTAINERS or e.tag in PARAGRAPHS and not e.in_article:
            text = (sums[e.end] - sums[e.start] * powers[e.end] * undo[e.start]) % PRIME
            if text:
                found[i] = (text ^ zlib.crc32(e.tag.encode())) & (1 << 62) - 1
    return found


def _own_spans(page: Page, recurring: dict[int, int]) -> list[tuple[int, int]]:
    """Where each article's own text begins and ends.

    Where no article is marked, it is the innermost element with most of the page's own text.
    A list or table with own text belongs to it as a whole.
    """
    own = [len(text.strip()) for text in page.texts]
    for e in page.dropped() + [page.elements[i] for i in recurring]:
        own[e.start:e.end] = [0] * (e.end - e.start)
    before = [0, *accumulate(own)]
    articles = [e for e in page.elements if e.is_article and not e.in_article and not e.dropped]
    if not articles:
        articles = [e for e in page.elements if e.tag in CONTAINERS and 2 * (before[e.end] - before[e.start]) > before[-1]][-1:]
    spans = []
    for start, end in [(e.start, e.end) for e in articles] or [(0, len(own))]:
        places = [i for i in range(start, end) if own[i]]
        if places:
            whole = [e for e in page.elements if e.tag in LISTS and start <= e.start and e.end <= end
                     and before[e.end] > before[e.start]]
            spans.append((min([places[0], *(e.start for e in whole)]), max([places[-1] + 1, *(e.end for e in whole)])))
    return spans


def template_elements(page: Page, recurring: set[int], common: set[int]) -> set[int]:
    """Numbers of the elements that are template, from the hashes that recur and those on a large share of pages."""
    found = {i: h for i, h in subtrees(page).items() if h in recurring} if recurring else {}
    spans = _own_spans(page, found) if found else []
    return {i for i, h in found.items() if h in common or not any(
        start <= page.elements[i].start and page.elements[i].end <= end for start, end in spans)}


def main_text(page: Page, gone: set[int]) -> str:
    """Text of the article without the elements ``gone``: white space folded, one line for each block."""
    marked = any(e.is_article and not e.dropped for e in page.elements)
    keep = [not marked] * len(page.texts)
    for e in page.elements if marked else ():
        if e.is_article and not e.in_article:
            keep[e.start:e.end] = [True] * (e.end - e.start)
    for e in page.dropped():
        keep[e.start:e.end] = [False] * (e.end - e.start)
    only = [e for e in page.elements if e.tag == "article" and not e.dropped]
    if only and any(e.tag == "main" or not e.tag == "article" and e.is_article for e in page.elements):
        inside = [False] * len(page.texts)
        for e in only:
            inside[e.start:e.end] = [True] * (e.end - e.start)
        keep = [a and b for a, b in zip(keep, inside)]
    for e in (page.elements[i] for i in gone):
        keep[e.start:e.end] = [False] * (e.end - e.start)
    lines: dict[int, list[str]] = {}
    for text, block, kept in zip(page.texts, page.blocks, keep):
        if kept:
            lines.setdefault(block, []).append(text)
    folded = (" ".join(html.unescape("".join(parts)).split()) for parts in lines.values())
    return "\n".join(line for line in folded if line)


def _host(url):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame) -> DataFrame:
    """``(host, source, recurring, common)``: for each page with any, its subtrees that recur on its host.

    A large host has many of them, so each page gets only its own.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, large, small = [], [], []
        for source in batch.column("html").to_pylist():
            page = parse(source or "")
            found = subtrees(page)
            keys.append(_digest(main_text(page, set())))
            large.append(sorted({h for i, h in found.items() if page.elements[i].tag in CONTAINERS}))
            small.append(sorted({h for i, h in found.items() if page.elements[i].tag in PARAGRAPHS}))
        hashes = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column("host"), batch.column("source"), pa.array(keys), pa.array(large, hashes),
             pa.array(small, hashes)], ["host", "source", "page_key", "containers", "paragraphs"])

    found = stored(map_batches(
        pages.select("host", "source", "html"), lambda: work,
        "host string, source long, page_key long, containers array<long>, paragraphs array<long>"), "page-subtrees")
    different = found.groupBy("host", "page_key").agg(
        F.min_by(F.struct("containers", "paragraphs"), F.size("containers")).alias("s"))
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = (different.select("host", F.explode(F.concat(
        F.transform("s.containers", lambda h: F.struct(h.alias("hash"), F.lit(CONTAINER_SHARE).alias("share"))),
        F.transform("s.paragraphs", lambda h: F.struct(h.alias("hash"), F.lit(PARAGRAPH_SHARE).alias("share")))))
        .alias("t")).groupBy("host", "t.hash", "t.share").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= LEAST_PAGES))
    recurring = stored(counts.join(sizes, "host").groupBy("host", "hash").agg(
        F.max(F.expr("n >= share * pages")).alias("common")), "recurring-subtrees")
    return (found.select("host", "source", F.explode(F.concat("containers", "paragraphs")).alias("hash")).distinct()
            .join(recurring, ["host", "hash"]).groupBy("host", "source")
            .agg(F.collect_list("hash").alias("recurring"),
                 F.collect_list(F.when(F.col("common"), F.col("hash"))).alias("common")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    Null and empty pages have an empty text.  Pages without a readable url form a
    host of their own.  Repeated rows stay; further columns are ignored.
    """
    rows = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"),
                        F.xxhash64("html").alias("source"))
    templates = stored(site_templates(rows), "site-templates")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for source, recurring, common in zip(*(batch.column(c).to_pylist() for c in ("html", "recurring", "common"))):
            page = parse(source or "")
            texts.append(main_text(page, template_elements(page, set(recurring or ()), set(common or ()))))
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return map_batches(rows.join(templates.hint("shuffle_hash"), ["host", "source"], "left")
                       .select("page_id", "url", "html", "recurring", "common"),
                       lambda: work, "page_id long, url string, text string, n_chars long")
