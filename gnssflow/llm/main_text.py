"""Main text of web pages by wrapper induction over the pages of each host.

Every page is read as a tree of elements in which equal siblings are folded into
one.  The most common tree of a host is its template; the trees of its other pages are
aligned with it by simple tree matching.  Text that stays the same at a template node on
nearly all pages belongs to the template; what varies there is content.  Where a host has few
pages, only nodes at which nothing varies count, and a host's only page has no template.  Elements that
HTML or their names mark as navigation, adverts, comments and the like are left out, unless
they hold the article: names such as "has-sidebar" tell of a layout, and some sites wrap the whole
page in a form.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from gnssflow.llm.common import broadcast_up_to, read_table, stored

#: Share of a host's different pages on which a text must recur to be template, if it has so many pages.
CONSTANT_SHARE, MANY_PAGES = 0.9, 10
#: Most of the text of few pages that can be template; pages that share more are copies of an article.
MOST_TEMPLATE = 0.5

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*)>|<(/?)([a-zA-Z][^\s/>]*)[^>]*>""",
    re.S)
#: Markup that takes up the rest of the page if it isn't closed.
UNCLOSED = re.compile(r"<!--|<!\[CDATA\[")
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = RAW_TEXT | set("head nav header footer aside button select menu dialog object".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark an element as no part of the article.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer header masthead menu nav navbar navigation newsletter notice "
    "notices popup promo promoted related reply replies respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget complementary contentinfo search".split())
#: Elements that are never left out for their names.
NEVER_LEFT_OUT = {"html", "body", "main", "article"}
#: Elements deeper in the page than this count as the last one above them; their text stays.
DEEPEST = 100
#: If less than this share of a page's text stands outside elements with such names, they hold the article.
LEAST_OUTSIDE = 0.1
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Open elements that a new element of the kind closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "main", "div", "section", "blockquote"}

SENTENCE_END = re.compile(r"""[.!?:;…]["'”»)\]]*\s*\Z""")

Tree = tuple  # (name, (child, ...))


@lru_cache(10_000)
def _is_left_out(attributes: str) -> bool:
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
    return bool(names) and not LEFT_OUT_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def _block_text(parts: list[tuple[str, str]]) -> str:
    """Text of a block from (text, marked inline element around it) pairs.

    What stands in a marked element is left out, but for links that are part of a sentence: other text
    follows them, or goes before without ending a sentence.
    """
    if any([marked for _, marked in parts]):
        plain = [i for i, (text, marked) in enumerate(parts) if not marked and text.strip()]
        last = plain[-1] if plain else -1
        before, kept = "", []
        for i, (text, marked) in enumerate(parts):
            if not marked or marked == "a" and (i < last or before and not SENTENCE_END.search(before)):
                kept.append(text)
            if not marked and text.strip():
                before = text
        return " ".join("".join(kept).split())
    return " ".join("".join([text for text, _ in parts]).split())


def _article_level(blocks: list[tuple[str, str, int, int]]) -> int:
    """Within how many elements with names from the list the article stands."""
    elements: dict[int, tuple[int, int]] = {}
    levels: dict[int, tuple[int, bool]] = {}
    for _, text, element, level in blocks:
        size, least = elements.get(element, (0, level))
        elements[element] = (size + len(text), min(least, level))
        size, holds_article = levels.get(level, (0, False))
        levels[level] = (size + len(text), holds_article or bool(element))
    outside, size, article = {}, 0, False  # text in fewer such elements than a level
    for level in sorted(levels):
        outside[level] = size
        size += levels[level][0]
    # An article or main element with more text than stands outside such names is the article.
    inner = max((level for element, (length, level) in elements.items() if element and length > outside[level]),
                default=0)
    for level in sorted(levels):
        article |= levels[level][1]
        if outside[level] + levels[level][0] >= LEAST_OUTSIDE * size and (level >= inner or article):
            return level
    return 0


def read_page(page: str) -> tuple[list[tuple[str, str]], set[str]]:
    """Blocks of the article as (path of elements, text), and the paths of the whole page."""
    # open_tags: (name, path, left out, number of the article or main element, elements with listed names)
    blocks, paths, open_tags, articles = [], {""}, [], 0
    open_names: Counter[str] = Counter()
    parts: list[tuple[str, str]] = []
    outermost = state = ("", "", False, 0, 0)
    # The inline element with a listed name around the text: its name, elements of that name open in it, and
    # how many blocks it stands in.  It ends with the last of these if it isn't closed.
    marked, nested, depth = "", 0, 0

    def close_block() -> None:
        if parts and not state[2]:
            text = _block_text(parts)
            if text:
                blocks.append((state[1], text, state[3], state[4]))
        parts.clear()

    def close_tag() -> str:
        name = open_tags.pop()[0]
        open_names[name] -= 1
        return name

    at, last = 0, page.rfind(">") + 1
    while at < len(page):
        mark = MARKUP.search(page, at, last) if at < last else None
        if mark:
            text, at = page[at:mark.start()], mark.end()
            if mark[0].startswith("<!--") and not mark[0].endswith("-->") \
                    or mark[0].startswith("<![CDATA[") and not mark[0].endswith("]]>"):
                at = len(page)
        else:  # no element ends after this point
            text, at = UNCLOSED.split(page[at:], maxsplit=1)[0], len(page)
        if text and not state[2]:
            parts.append((html.unescape(text) if "&" in text else text, marked))
        name = (mark[2] or mark[5] or "").lower() if mark else ""
        if not name:
            continue
        if name == "br":
            parts.append((" ", marked))
            continue
        inline = name in INLINE
        if mark[1] or mark[4]:
            if name == marked:
                nested -= 1
                marked = marked if nested else ""
            if inline or not open_names[name]:
                continue
            close_block()
            while close_tag() != name:
                pass
            state = open_tags[-1] if open_tags else outermost
            marked = marked if len(open_tags) >= depth else ""
            continue
        if name in VOID:
            if not inline:
                close_block()
            continue
        named = name == "form" or bool(mark[3]) and name not in NEVER_LEFT_OUT and _is_left_out(mark[3])
        if inline:
            if name == marked and name != "a":
                nested += 1
            elif named and (not marked or name == marked):
                marked, nested, depth = name, 1, len(open_tags)
            elif name == marked:  # links don't hold links: a new one ends the last
                marked = ""
            continue
        close_block()
        if open_tags and open_tags[-1][0] == "p":
            close_tag()
        closes = CLOSED_BY.get(name, ())
        while closes and open_tags and open_tags[-1][0] not in SCOPES:
            if close_tag() in closes and name != "tr":
                break
        state = open_tags[-1] if open_tags else outermost
        marked = marked if len(open_tags) >= depth else ""
        if name in RAW_TEXT:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        path = f"{state[1]}/{name}" if len(open_tags) < DEEPEST else state[1]
        paths.add(path)
        if name in ("article", "main") and not state[3]:
            articles += 1
            state = (*state[:3], articles, state[4])
        state = (name, path, state[2] or name in LEFT_OUT, state[3], state[4] + (named or bool(marked)))
        open_tags.append(state)
        open_names[name] += 1
    close_block()
    level = _article_level(blocks)
    blocks = [block for block in blocks if block[3] <= level]
    in_article = any(block[2] for block in blocks)
    return [(path, text) for path, text, inside, _ in blocks if inside or not in_article], paths


def tree_of(paths: list[str]) -> Tree:
    """The folded tree that a sorted list of paths describes."""
    children: dict[str, list[str]] = {}
    for path in paths:
        if path:
            children.setdefault(path.rpartition("/")[0], []).append(path)

    def grow(path: str) -> Tree:
        return path.rpartition("/")[2], tuple(grow(child) for child in children.get(path, ()))
    return grow("")


def match_trees(template: Tree, tree: Tree) -> tuple[int, dict[str, str]]:
    """Simple tree matching: the size of the largest alignment that keeps order and ancestry.

    Also returns which template path each aligned path of ``tree`` stands at.
    """
    if template[0] != tree[0]:
        return 0, {}
    rows = [[(0, {})] * (len(tree[1]) + 1)]
    for ours in template[1]:
        row = [(0, {})]
        for j, theirs in enumerate(tree[1]):
            size, pairs = match_trees(ours, theirs)
            best = max(row[j], rows[-1][j + 1], key=lambda x: x[0])
            if size and rows[-1][j][0] + size > best[0]:
                best = (rows[-1][j][0] + size, rows[-1][j][1] | pairs)
            row.append(best)
        rows.append(row)
    size, pairs = rows[-1][-1]
    at, to = (f"/{tree[0]}" if tree[0] else ""), (f"/{template[0]}" if template[0] else "")
    return size + 1, {at: to} | {at + a: to + b for a, b in pairs.items()}


@lru_cache(10_000)
def _alignment(template: str, tree: str) -> dict[str, str]:
    return match_trees(tree_of(template.split(" ")), tree_of(tree.split(" ")))[1]


def _host(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _checksum(text: str) -> int:
    data = text.encode("utf-8", "surrogatepass")
    return zlib.crc32(data) << 31 | zlib.adler32(data) >> 1


def _placed(places: dict[str, str], path: str, text: int) -> int | None:
    """Checksum of a text together with the template node at which it stands; None if it stands at none."""
    return _checksum(f"{places[path]} {text}") if path in places else None


def is_template(text: int, path: str, places: dict[str, str], template: set[int]) -> bool:
    """Whether a text belongs to the template where it stands; without a node there, the text alone decides."""
    return (_placed(places, path, text) if path in places else text) in template


def constant_texts(pages: pd.DataFrame) -> list[int]:
    """Template texts of a host with few pages: those at nodes that hold the same on every page.

    Checksums of the texts, alone and with their nodes.
    """
    nodes: dict[str, list[set[int]]] = {}
    sizes: dict[int, int] = {}
    total = 0
    for i, page in enumerate(pages.itertuples(index=False)):
        places = _alignment(page.template, page.tree)
        for path, text, size in zip(page.paths, page.texts, page.sizes):
            total += size
            sizes[text] = sizes.get(text, 0) + size
            if path in places:
                nodes.setdefault(places[path], [set() for _ in range(len(pages))])[i].add(text)
    constant = {(text, _checksum(f"{node} {text}")) for node, found in nodes.items()
                if all(texts == found[0] for texts in found) for text in found[0]}
    small = sum(sizes[text] for text in {text for text, _ in constant}) <= MOST_TEMPLATE * total
    return sorted({checksum for pair in constant for checksum in pair}) if small else []


def template_texts(pages: DataFrame) -> DataFrame:
    """Hosts with their template tree and the checksums of its texts: (host, tree, template array<long>).

    Pages with equal content count once, so copies of an article are no template.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url, page in zip(batch["url"], batch["html"]):
                blocks, paths = read_page(page or "")
                rows.append((_host(url), " ".join(sorted(paths)), _checksum("\n".join(t for _, t in blocks)),
                             [path for path, _ in blocks], [_checksum(text) for _, text in blocks],
                             [len(text) for _, text in blocks]))
            yield pd.DataFrame(rows, columns=["host", "tree", "content", "paths", "texts", "sizes"])

    read_pages = stored(pages.select(F.col("url").cast("string"), F.col("html").cast("string")).mapInPandas(
        read, "host string, tree string, content long, paths array<string>, texts array<long>, sizes array<int>")
        .dropDuplicates(["host", "content"]), "page-blocks")
    trees = read_pages.groupBy("host", "tree").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("host").agg(F.max_by("tree", F.struct("n", "tree")).alias("template"),
                             F.sum("n").alias("pages")).where("pages > 1")
    trees = stored(trees, "host-trees")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, tree, template, pages, paths, texts in batch.itertuples(index=False):
                places = _alignment(template, tree)
                rows += {(host, pages, _placed(places, path, text), text) for path, text in zip(paths, texts)
                         if path in places}
            yield pd.DataFrame(rows, columns=["host", "pages", "placed", "text"])

    def align_few(host: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [host[0]], "template": [constant_texts(group)]})

    # Hosts with many pages are left out before pages are dealt by host.
    few = read_pages.join(broadcast_up_to(trees.where(F.col("pages") < MANY_PAGES), 50_000), "host") \
        .select("host", "tree", "template", "paths", "texts", "sizes") \
        .groupBy("host").applyInPandas(align_few, "host string, template array<long>").where(F.size("template") > 0)
    many = read_pages.join(trees.where(F.col("pages") >= MANY_PAGES), "host") \
        .select("host", "tree", "template", "pages", "paths", "texts") \
        .mapInPandas(align, "host string, pages long, placed long, text long") \
        .groupBy("host", "pages", "placed", "text").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= CONSTANT_SHARE * F.col("pages")) \
        .groupBy("host").agg(F.array_union(F.collect_set("text"), F.collect_set("placed")).alias("template"))
    return many.unionByName(few).join(trees.select("host", F.col("template").alias("tree")), "host")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each row of ``pages`` (page_id, url, html), blocks joined by newlines.

    Null or empty pages give an empty text; pages without a usable url share one host;
    repeated rows are kept; other columns are ignored.
    """
    templates = stored(template_texts(pages), "templates")
    host = F.pandas_udf(lambda urls: urls.map(_host), "string")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, tree, template in zip(batch["html"], batch["tree"], batch["template"]):
                blocks, paths = read_page(page or "")
                if template is not None:
                    known, places = set(template), _alignment(tree, " ".join(sorted(paths)))
                    blocks = [(path, text) for path, text in blocks
                              if not is_template(_checksum(text), path, places, known)]
                texts.append("\n".join(text for _, text in blocks))
            yield batch[["page_id", "url"]].assign(text=texts)

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")) \
        .withColumn("host", host("url")) \
        .join(broadcast_up_to(templates, 50_000), "host", "left") \
        .select("page_id", "url", "html", "tree", "template") \
        .mapInPandas(extract, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
