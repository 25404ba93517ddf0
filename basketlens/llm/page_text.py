"""Extract the main text of web pages by learning each host's template.

Pages of one host share a template.  Every page becomes a small tree of its
elements; runs of equal siblings, such as paragraphs, count as one.  Trees of
a host are aligned by simple tree matching and merged: a node whose text is
the same on every page belongs to the template, one whose text varies is a
slot.  The part of the tree that holds most of the varying text is where the
host keeps its articles.

Merging keeps one tree per host and task, and trees of tasks merge like those
of pages, so a host with very many pages costs no more memory than a small one.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import checkpoint
from basketlens.sources.tables import table_path

# A quote only opens a value right after an equals sign; elsewhere it is a plain character.
_VALUE = r"\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:{_VALUE})?+)*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(rf"([^\s=/>]++)(?:\s*+=\s*+({_VALUE}))?+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

#: Elements whose content is no text at all.
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title"}
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in _RAW}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Blocks of text, and blocks that hold other blocks.
_TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre", "blockquote", "table", "tr", "td", "th", "tbody", "thead", "figure", "figcaption", "address"}
_BLOCKS = _TEXTUAL | {"html", "head", "body", "div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "fieldset", "hr", "center", "details", "summary", "dialog"}
#: Texts that name what follows; articles of a host may well share them.
_NAMING = {"h1", "h2", "h3", "h4", "h5", "h6", "th", "dt", "caption", "figcaption", "summary"}
#: Levels of elements that a template tells apart; text below belongs to the last of them.
DEEPEST = 100
#: Elements that hold an article whatever their class, id or role says.
_CORE = {"main", "article"}
_HOLDERS = _CORE | {"html", "body"}
#: Ends the label of an element whose class, id or role names something around an article.
_DOUBT = " *"
#: What surrounds an article, by element and by words in class, id or role.
_AROUND = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_AROUND_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass
class Node:
    """An element of one page or of a template: text digest (-1 if it varies), characters, pages, and children."""

    label: str
    digest: int = 0
    chars: int = 0
    pages: int = 1
    many: bool = False
    children: list["Node"] = field(default_factory=list)

    def pack(self) -> list:
        return [self.label, self.digest, self.chars, self.pages, int(self.many), [c.pack() for c in self.children]]

    @staticmethod
    def unpack(x: list) -> "Node":
        return Node(x[0], x[1], x[2], x[3], bool(x[4]), [Node.unpack(c) for c in x[5]])


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """The name of an element in the tree, and whether it surely surrounds an article.

    Words such as sidebar may also name the layout of a container with the
    article in it, so they only mark the label; the template decides.
    """
    found = {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    words = set(re.findall(r"[a-z]+", " ".join(found.get(name, "") for name in ("class", "id", "role")).lower()))
    label = f"{tag}.{re.sub(r'[0-9]+', '', found.get('class', ''))}" if "class" in found else tag
    if words & _AROUND_WORDS and tag not in _HOLDERS:
        label = (label if "." in label else f"{label}.") + _DOUBT
    return label, tag in _AROUND or "hidden" in found or bool(_NOT_SHOWN.search(found.get("style", "")))


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Blocks of text outside elements that surely surround an article: path of labels from the root, and text."""
    out: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, str, bool]] = []
    text: list[str] = []

    def flush() -> None:
        if text and (joined := " ".join("".join(text).split())) and not any(around for _, _, around in stack):
            labels = (label for tag, label, _ in stack if tag in _BLOCKS or label.endswith(_DOUBT))
            out.append((tuple(islice(labels, DEEPEST)), joined))
        text.clear()

    # Nothing after the last ">" can be a tag, however many seem to begin there.
    last = page.rfind(">") + 1
    if (unclosed := page.find("<!--", last)) >= 0:
        page = page[:unclosed]
    place, opened = 0, Counter()
    while m := _TOKEN.search(page, place, last):
        closing, tag = m[1], (m[2] or "").lower()
        if m.start() > place:
            text.append(html.unescape(page[place : m.start()]))
        place = m.end()
        if not tag:
            continue
        if tag in _BLOCKS:
            flush()
        if closing:
            while opened[tag]:
                opened[closed := stack.pop()[0]] -= 1
                if closed == tag:
                    break
        elif tag in _RAW:
            # Scripts may hold anything that looks like a tag; only their own closing tag ends them.
            if not m[3].endswith("/"):
                end = _RAW_END[tag].search(page, place)
                place = end.end() if end else len(page)
        elif tag == "br":
            text.append(" ")
        elif tag not in _VOID:
            if tag in _BLOCKS:
                # A new block ends an open paragraph, and a list item or cell the one before.
                for k in range(len(stack) - 1, -1, -1):
                    open_tag = stack[k][0]
                    if open_tag == "p" or open_tag == tag and tag in ("li", "td", "th", "tr", "dt", "dd"):
                        opened.subtract(t for t, _, _ in stack[k:])
                        del stack[k:]
                        break
                    if open_tag in _BLOCKS and open_tag not in ("td", "th", "dt", "dd"):
                        break
            label, around = _label(tag, m[3])
            if tag == "header" and not opened["article"] and not opened["main"]:
                around = True
            stack.append((tag, label, around))
            opened[tag] += 1
    text.append(html.unescape(page[place:]))
    flush()
    return out


def page_tree(found: list[tuple[tuple[str, ...], str]]) -> Node:
    """The tree that the blocks of a page span."""
    root = Node("")
    for path, text in found:
        node = root
        node.chars += len(text)
        for label in path:
            if node.children and node.children[-1].label == label:
                last = node.children[-1]
                last.many |= label == path[-1]
            else:
                node.children.append(last := Node(label))
            node = last
            node.chars += len(text)
        node.digest = crc32(text.encode(), node.digest) or 1
    return root


def _tag(label: str) -> str:
    return label.partition(".")[0]


def _size(node: Node) -> int:
    return 1 + sum(map(_size, node.children))


def _match(a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
    """Most nodes that can be matched in order below ``a`` and ``b``, and the pairs of children."""
    if a.label != b.label:
        return 0, []
    table = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + _match(x, y)[0])
    pairs, i, j = [], len(a.children), len(b.children)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return 1 + table[-1][-1], pairs[::-1]


def merge(a: Node, b: Node) -> Node:
    """The template of two trees: matched nodes become one, others stay side by side."""
    _, pairs = _match(a, b)
    children, i, j = [], 0, 0
    for x, y in [*pairs, (len(a.children), len(b.children))]:
        known = {c.label for c in a.children[i:x]}
        children += a.children[i:x]
        children += [c for c in b.children[j:y] if c.label not in known]
        if x < len(a.children):
            children.append(merge(a.children[x], b.children[y]))
        i, j = x + 1, y + 1
    return Node(a.label, a.digest if a.digest == b.digest else -1, a.chars + b.chars, a.pages + b.pages, a.many or b.many, children)


def _varying(node: Node) -> int:
    """Characters below a node that are not the same on every page."""
    own = node.chars - sum(c.chars for c in node.children)
    return (own if node.digest < 0 or node.pages == 1 else 0) + sum(map(_varying, node.children))


def _core(node: Node) -> int:
    """Varying characters inside main and article elements."""
    return _varying(node) if _tag(node.label) in _CORE else sum(map(_core, node.children))


def _free(node: Node, measure: Callable[[Node], int]) -> int:
    """What ``measure`` finds in a node outside the marked elements below it."""
    if measure is _core and _tag(node.label) in _CORE:
        return measure(node)
    return measure(node) - sum(measure(c) - (0 if c.label.endswith(_DOUBT) else _free(c, measure)) for c in node.children)


def _scope(node: Node) -> tuple[Callable[[Node], int], int]:
    """How to measure marked elements below a node, and what they must exceed to hold the article."""
    measure = _core if any(map(_core, node.children)) else _varying
    free = sum(_free(c, measure) for c in node.children if not c.label.endswith(_DOUBT))
    return measure, free if measure is _core else max(free, sum(map(measure, node.children)) // 2)


def without_surroundings(template: Node) -> tuple[Node, list[list[str]]]:
    """``template`` without the marked elements that surround the article, and the paths of those that hold it.

    A marked element holds the article if it has more of the text in main and
    article elements than all unmarked places together.  Where there are no
    such elements, it must have most of the varying text.
    """
    holders = []

    def prune(node: Node, path: list[str], measure: Callable[[Node], int], least: int) -> Node:
        children = []
        for child in node.children:
            place, marked = [*path, child.label], child.label.endswith(_DOUBT)
            if marked and measure(child) <= least:
                continue
            if marked:
                holders.append(place)
            children.append(prune(child, place, *(_scope(child) if marked or _tag(child.label) in _CORE else (measure, least))))
        lost = sum(c.chars for c in node.children) - sum(c.chars for c in children)
        return Node(node.label, node.digest, node.chars - lost, node.pages, node.many, children)

    return prune(template, [], *_scope(template)), holders


def article_path(template: Node) -> list[str]:
    """Labels that lead to the lowest part of the pages that holds all their varying text.

    Text that varies outside a main or article element with most of it, such as
    a visitor count, does not belong to the article.
    """
    measure = _varying if _varying(template) else (lambda n: n.chars)
    path, node = [], template
    while node.children:
        best = max(node.children, key=measure)
        whole = measure(best) == measure(node)
        if best.many or _tag(best.label) in _TEXTUAL or not (whole or not _inside_core(path) and _core(best) > 0.5 * measure(node)):
            break
        path.append(best.label)
        node = best
    return path


def _inside_core(path: list[str]) -> bool:
    return any(_tag(label) in _CORE for label in path)


def _constant(template: Node, path: list[str]) -> list[list[str]]:
    """Places inside the article part whose text never changes while the rest does, headings aside."""
    node = template
    for label in path:
        node = next(c for c in node.children if c.label == label)
    if node.pages < 5 or not _varying(node):
        return []

    def below(parent: Node, place: list[str]) -> Iterator[list[str]]:
        for c in parent.children:
            if c.children:
                yield from below(c, [*place, c.label])
            elif c.digest > 0 and c.pages >= 0.5 * node.pages and c.pages > 4 and _tag(c.label) not in _NAMING:
                yield [*place, c.label]

    return list(below(node, path))


def _outside_marks(found: list[tuple[tuple[str, ...], str]], holders: set[tuple[str, ...]]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks outside marked elements, except those that hold the article on this host or, without any other block, on this page."""

    def marked(path: tuple[str, ...]) -> bool:
        return any(label.endswith(_DOUBT) and path[: k + 1] not in holders for k, label in enumerate(path))

    return [b for b in found if not marked(b[0])] or [b for b in found if _inside_core(b[0])]


def rule_of(template: Node) -> tuple[tuple[str, ...], set[tuple[str, ...]], set[tuple[str, ...]]]:
    """Where a host keeps its articles: path, constant places below it, and marked elements that hold them."""
    template, holders = without_surroundings(template)
    path = article_path(template)
    return tuple(path), set(map(tuple, _constant(template, path))), set(map(tuple, holders))


def apply_rule(found: list[tuple[tuple[str, ...], str]], path: tuple[str, ...], constant: set[tuple[str, ...]], holders: set[tuple[str, ...]]) -> list[str]:
    """The texts of a page's blocks that belong to its article; all outside surroundings if none is where the host keeps them."""
    found = _outside_marks(found, holders)
    return [text for place, text in found if place[: len(path)] == path and place not in constant] or [text for _, text in found]


def _host(url: F.Column) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _templates(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """One merged tree per host."""

    def packed(trees: dict[str, Node]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(trees), pa.string()), pa.array([json.dumps(t.pack()) for t in trees.values()], pa.string())], ["host", "tree"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, Node] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if page:
                    tree = page_tree(blocks(page))
                    trees[host] = merge(trees[host], tree) if host in trees else tree
            if len(trees) > 20_000:
                yield packed(trees)
                trees = {}
        yield packed(trees)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, Node] = {}
        for batch in batches:
            for host, tree in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tree = Node.unpack(json.loads(tree))
                trees[host] = merge(trees[host], tree) if host in trees else tree
        yield packed(trees)

    schema = "host string, tree string"
    learnt = pages.select(_host(F.col(url_col)).alias("host"), html_col).mapInArrow(learn, schema)
    # Trees of a common host first meet in several tasks.
    some = learnt.withColumn("salt", F.spark_partition_id() % 32).repartition("host", "salt").drop("salt").mapInArrow(join, schema)
    return some.repartition("host").mapInArrow(join, schema)


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each: blocks in page order, joined by line feeds.

    Character references are decoded and white space inside a block becomes one
    blank.  A page without an article has an empty text, as has a null or empty
    one.  Pages without a usable URL share one template.  A column ``text`` of
    the input is replaced.
    """
    pages = pages.drop("text")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = []
            for tree in batch.column(1).to_pylist():
                path, *places = rule_of(Node.unpack(json.loads(tree)))
                rules.append(json.dumps([path, *map(list, places)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rules, pa.string())], ["__host", "__rule"])

    rules = checkpoint(_templates(pages, url_col, html_col).mapInArrow(place, "__host string, __rule string"))
    # A rule takes some hundred bytes: a million hosts are still broadcast, more are joined by shuffling.
    rules = F.broadcast(rules) if rules.count() <= 200_000 else rules
    columns = pages.columns
    at = columns.index(html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed: dict[str, tuple] = {}
        for batch in batches:
            texts = []
            for page, rule in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist()):
                found = blocks(page) if page else []
                if rule is not None:
                    if rule not in parsed:
                        path, *places = json.loads(rule)
                        parsed[rule] = tuple(path), *({tuple(p) for p in x} for x in places)
                    kept = apply_rule(found, *parsed[rule])
                else:
                    kept = [text for _, text in found]
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], pa.array(texts, pa.string())], [*columns, "text"])

    joined = pages.withColumn("__host", _host(F.col(url_col))).join(rules, "__host", "left").select(*columns, "__rule")
    return joined.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
