"""Main text of web pages: wrappers are induced from each host's pages by simple tree matching."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import text as T
from salesops.llm.storage import corpus_table, stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements of which any number stand side by side with the same meaning.
REPEATED = {"p", "li", "tr", "td", "th", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "option"}
#: Elements that an element of the same kind, or a block for p, closes.
CLOSED_BY = {"li": {"li"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
             "option": {"option"}}
BESIDE = {"head", "title", "nav", "footer", "aside", "form", "button", "select", "textarea", "noscript", "template", "iframe", "svg",
          "dialog", "menu", "object", "audio", "video", "canvas"}
#: Words of a class, id or role that say that an element is not the article.
BESIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments comentarios kommentare "
    "consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter "
    "notice notices notification overlay pager pagination popup promo promotion related reply replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget widgets complementary masthead topbar".split())
#: Words that make a class one of states, such as has-sidebar or comments-open, which say nothing of what the element is.
STATES = set("has with without no not is open opened closed enabled disabled allowed layout on off".split())
#: An element's own reasons to be beside the article: none, its class, id or role, its tag, or being a header that no article holds.
FREE, NAMED, TAGGED, HEADER = range(4)
#: Open elements from which on the tree gets no deeper, but for what is beside or within the article.
DEPTH = 60
#: Texts that a node keeps count of; the rarest go first.
SKETCH = 256
#: Pages that a node must have been seen on before any text of it counts as template.
PAGES = 8


class Node:
    """An element, or in a wrapper the same element of many pages: how many had a text there, and by hash how many had which."""

    __slots__ = ("label", "children", "beside", "article", "reason", "core", "pages", "counts", "fixed")

    def __init__(self, label: str, beside: bool = False, article: bool = False):
        self.label, self.children, self.beside, self.article = label, [], beside, article
        self.reason, self.core = FREE, False
        self.pages, self.counts, self.fixed = 0, {}, frozenset()

    def settle(self, parent: Node) -> None:
        """Tell from its parent and itself whether the element is beside the article, and whether it is within it."""
        self.beside = parent.beside or self.reason in (NAMED, TAGGED) or (self.reason == HEADER and not parent.article)
        self.article = parent.article or (self.core and not self.beside)

    def shape(self) -> str:
        return f"{self.label}({','.join(c.shape() for c in self.children)})" if self.children else self.label

    def add(self, pages: int, counts: dict[int, int]) -> None:
        self.pages += pages
        for text, n in counts.items():
            self.counts[text] = self.counts.get(text, 0) + n
        if len(self.counts) > 4 * SKETCH:
            self.trim()

    def trim(self) -> None:
        """Keep the most frequent texts; all counts go down by that of the first to go, so sums of trimmed counts stay in bounds."""
        if len(self.counts) > SKETCH:
            least = sorted(self.counts.values(), reverse=True)[SKETCH]
            self.counts = {text: n - least for text, n in self.counts.items() if n > least}

    def template(self) -> list[int]:
        """The texts that most pages have here. Headings, paragraphs, items and cells of an article are always content."""
        if self.pages < PAGES or (self.article and self.label.split(".")[0] in REPEATED):
            return []
        return sorted(text for text, n in self.counts.items() if 2 * n > self.pages)


def _names(attributes: str) -> str:
    return " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)).lower() if "=" in attributes else ""


def _named_beside(tag: str, names: str) -> bool:
    """Whether a class, id or role says that an element is not the article; of main and article only a whole name does."""
    for name in names.split():
        words = [name] if tag in ("main", "article") else re.split(r"[^a-z]+", name)
        if not BESIDE_NAMES.isdisjoint(words) and STATES.isdisjoint(words):
            return True
    return False


def _node(parent: Node, tag: str, names: str) -> Node:
    node = Node(f"{tag}.{re.sub(r'[0-9]+', '0', names)}" if names else tag)
    if tag in BESIDE:
        node.reason = TAGGED
    elif names and tag not in ("html", "body") and _named_beside(tag, names):
        node.reason = NAMED
    elif tag == "header":
        node.reason = HEADER
    node.core = tag in ("article", "main") or "main" in names.split()
    node.settle(parent)
    return node


def _child(parent: Node, tag: str, attributes: str) -> Node:
    node = _node(parent, tag, _names(attributes))
    if tag in REPEATED:
        for child in parent.children:
            if child.label == node.label:
                return child
    parent.children.append(node)
    return node


def _deep_child(parent: Node, tag: str, attributes: str) -> Node:
    """The parent itself, or if the element's place by the article is another, one node for all such elements in it."""
    node = _node(parent, tag, _names(attributes))
    if (node.beside, node.article) == (parent.beside, parent.article):
        return parent
    node.label = f"#{node.beside:d}{node.article:d}"
    for child in parent.children:
        if child.label == node.label:
            return child
    parent.children.append(node)
    return node


def _free_article(root: Node, blocks: list[tuple[Node, str]]) -> None:
    """Where class words alone would take away the article, let them not count for what holds it.

    That is so if they leave no article or main of the page, or on a page without these less than a tenth of its text. What
    is freed is the article with the most text and all that holds it, or else each element that holds most of the text.
    """
    own: dict[int, int] = {}
    for node, text in blocks:
        own[id(node)] = own.get(id(node), 0) + len(text)
    cores: list[tuple[int, list[Node]]] = []
    sizes: dict[int, int] = {}

    def visit(node: Node, path: list[Node]) -> int:
        size = own.get(id(node), 0) + sum(visit(c, [*path, c]) for c in node.children if c.reason != TAGGED)
        sizes[id(node)] = size
        if node.core and size:
            cores.append((size, path))
        return size

    total = visit(root, [])
    if cores:
        if any(not path[-1].beside for _, path in cores):
            return
        path = max(cores, key=lambda x: x[0])[1]
    else:
        if 10 * sum(len(t) for n, t in blocks if not n.beside) >= total:
            return
        path, node = [], root
        while node is not None:
            node = next((c for c in node.children if 2 * sizes.get(id(c), 0) > total), None)
            path += [node] if node else []
    for node in path:
        node.reason = FREE
    waiting = [root]
    while waiting:
        node = waiting.pop()
        for child in node.children:
            child.settle(node)
        waiting += node.children


def _condense(root: Node, blocks: list[tuple[Node, str]]) -> list[tuple[Node, str]]:
    """Make siblings of equal shape one node, so that a page of very many blocks has a small tree; returns the blocks with their new nodes."""
    same: dict[int, Node] = {}
    forms: dict[tuple, int] = {}

    def visit(node: Node) -> int:
        kept: dict[int, Node] = {}
        for child in node.children:
            first = kept.setdefault(visit(child), child)
            if first is not child:
                same.update((id(a), b) for a, b in zip(_nodes(child), _nodes(first), strict=True))
        node.children = list(kept.values())
        return forms.setdefault((node.label, node.beside, node.article, *kept), len(forms))

    visit(root)

    def now(node: Node) -> Node:
        while id(node) in same:
            node = same[id(node)]
        return node

    return [(now(node), text) for node, text in blocks]


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of a page's blocks, and their texts in order, white space made one space."""
    root = Node("#")
    open_: list[tuple[str, Node]] = [("#", root)]
    blocks: list[tuple[Node, str]] = []
    words: list[str] = []
    hidden: list[str] = []  # an inline element that isn't part of the text, and those open in it

    def end_block() -> None:
        hidden.clear()
        if words:
            text = " ".join("".join(words).split())
            if text:
                blocks.append((open_[-1][1], text))
            words.clear()

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at and not hidden:
            text = page[at:found.start()]
            words.append(html.unescape(text) if "&" in text else text)
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if found[2]:
                if tag in hidden:
                    del hidden[len(hidden) - 1 - hidden[::-1].index(tag):]
            elif hidden or ("=" in found[4] and _named_beside(tag, _names(found[4]))):
                hidden.append(tag)
            continue
        if tag in VOID:
            if tag == "br":
                words.append(" ")
            elif tag == "hr":
                end_block()
            continue
        end_block()
        if found[2]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
            continue
        if open_[-1][0] == "p" or (tag == "body" and any(t == "head" for t, _ in open_)):
            del open_[next(k for k, (t, _) in enumerate(open_) if t in ("p", "head")):]
        elif tag in CLOSED_BY and open_[-1][0] in CLOSED_BY[tag]:
            open_.pop()
        parent = open_[-1][1]
        open_.append((tag, (_child if len(open_) < DEPTH else _deep_child)(parent, tag, found[4])))
    if at < len(page) and not hidden:
        words.append(html.unescape(page[at:]))
    end_block()
    if any(n.beside and n.reason == NAMED for n in _nodes(root)):
        _free_article(root, blocks)
    return root, _condense(root, blocks)


def match(one: Node, other: Node, pairs: list[tuple[Node, Node]] | None = None) -> int:
    """Simple tree matching: the most nodes of two trees that fit, labels equal and order kept.

    `pairs` receives the nodes that belong together.
    """
    if one.label != other.label:
        return 0
    common = {x.label for x in one.children} & {x.label for x in other.children}
    a, b = ([x for x in n.children if x.label in common] for n in (one, other))
    fits = [[match(x, y) for y in b] for x in a]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + fits[i][j])
    if pairs is not None:
        pairs.append((one, other))
        i, j = len(a), len(b)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                match(a[i], b[j], pairs)
    return 1 + best[-1][-1]


def merge(page: Node, wrapper: Node) -> dict[int, Node]:
    """Add to a wrapper what it lacks of a page's tree; returns the wrapper's node for each of the page's, by id."""
    pairs: list[tuple[Node, Node]] = []
    match(page, wrapper, pairs)
    own = {id(a): b for a, b in pairs}
    for a, b in pairs:
        place = 0
        for child in a.children:
            if id(child) in own:
                place = b.children.index(own[id(child)]) + 1
            else:
                new = Node(child.label, child.beside, child.article)
                b.children.insert(place, new)
                place += 1
                own.update(merge(child, new))
    return own


def _nodes(tree: Node) -> Iterator[Node]:
    yield tree
    for child in tree.children:
        yield from _nodes(child)


def _pack(n: Node) -> list:
    n.trim()
    return [n.label, n.beside, n.article, n.pages, list(n.counts.items()), [_pack(c) for c in n.children]]


def _unpack(x: list) -> Node:
    n = Node(*x[:3])
    n.pages, n.counts, n.children = x[3], dict(x[4]), [_unpack(c) for c in x[5]]
    return n


def _fixed(tree: Node) -> list:
    """The wrapper as the labels of its nodes and the hashes of their texts that are part of the template."""
    return [tree.label, tree.template(), [_fixed(c) for c in tree.children]]


def _wrapper(x: list) -> Node:
    n = Node(x[0])
    n.fixed, n.children = frozenset(x[1]), [_wrapper(c) for c in x[2]]
    return n


_WRAPPERS = pa.schema([("host", pa.string()), ("wrapper", pa.string())])


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a task's pages."""
    wrappers: dict[str, Node] = {}
    aligned: dict[tuple[str, str], list[Node]] = {}
    for batch in T.sparing(batches):
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            tree, blocks = parse(page.as_py())
            shape = (host, tree.shape())
            if shape not in aligned:
                own = merge(tree, wrappers.setdefault(host, Node("#")))
                aligned[shape] = [own[id(n)] for n in _nodes(tree)]
            own = {id(a): b for a, b in zip(_nodes(tree), aligned[shape], strict=True)}
            seen: dict[int, dict[int, int]] = {}
            for node, text in blocks:
                if not node.beside:
                    seen.setdefault(id(node), {})[xxhash.xxh3_64_intdigest(text)] = 1
            for node, counts in seen.items():
                own[node].add(1, counts)
            if len(aligned) > 10_000:
                aligned.clear()
    yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(
        [json.dumps(_pack(w)) for w in wrappers.values()], pa.string())], schema=_WRAPPERS)


def _join(host: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from several of the same host."""
    whole = Node("#")
    for row in rows.wrapper:
        tree = _unpack(json.loads(row))
        own = merge(tree, whole)
        for node in _nodes(tree):
            own[id(node)].add(node.pages, node.counts)
    return pd.DataFrame({"host": [host[0]], "wrapper": [json.dumps(_pack(whole))]})


def main_text(blocks: list[tuple[Node, str]], fixed: dict[int, frozenset[int]]) -> str:
    """The texts of the article: what isn't beside it or template, within article or main if the page has one.

    `fixed` has the template's texts by node. A page that has no others keeps them.
    """
    own = [(n, t) for n, t in blocks if not n.beside]
    left = [(n, t) for n, t in own if id(n) not in fixed or xxhash.xxh3_64_intdigest(t) not in fixed[id(n)]] or own
    inside = [t for n, t in left if n.article]
    return "\n".join(inside or [t for _, t in left])


_TEXTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Node] = {}
    aligned: dict[tuple[str, str], dict[int, frozenset[int]]] = {}
    for batch in T.sparing(batches):
        texts = []
        for page, wrapper in zip(batch.column("html"), batch.column("wrapper").to_pylist(), strict=True):
            tree, blocks = parse(page.as_py())
            shape = (wrapper, tree.shape())
            if shape not in aligned:
                if len(aligned) > 10_000:
                    aligned.clear()
                    wrappers.clear()
                if wrapper not in wrappers:
                    wrappers[wrapper] = _wrapper(json.loads(wrapper))
                pairs: list[tuple[Node, Node]] = []
                match(tree, wrappers[wrapper], pairs)
                fixed = {id(a): b.fixed for a, b in pairs if b.fixed}
                aligned[shape] = {k: fixed[id(n)] for k, n in enumerate(_nodes(tree)) if id(n) in fixed}
            places = aligned[shape]
            texts.append(main_text(blocks, {id(n): places[k] for k, n in enumerate(_nodes(tree)) if k in places} if places else {}))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], schema=_TEXTS)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: the article, without what surrounds it on its host's pages.

    Each task aligns the pages it reads into one tree per host; those trees are joined host by
    host. A text that most pages have in the same node is part of the template, all others are
    content. What its element or its class, id or role marks as menu, header, footer, sidebar,
    notice, advert, form or comment is left out on any host, unless that would take the article itself.

    `pages` has page_id, url and html. Returns page_id, url, text (blocks joined by a line feed;
    character references decoded, white space within a block one space) and n_chars. A null or
    empty page has an empty text; pages without a url count as one host.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), "^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(_induce, schema).withColumn("part", F.spark_partition_id() % 32)
    joined = parts.groupBy("host", "part").applyInPandas(_join, schema).groupBy("host").applyInPandas(_join, schema)

    @F.pandas_udf("string")
    def fixed(wrapper: pd.Series) -> pd.Series:
        return wrapper.map(lambda w: json.dumps(_fixed(_unpack(json.loads(w)))))

    wrappers = stored(joined.select("host", fixed("wrapper").alias("wrapper")), "wrappers")
    return pages.join(wrappers, "host").select("page_id", "url", "html", "wrapper").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all `pages`."""
    return extract(corpus_table(spark, data_dir, "pages"))
