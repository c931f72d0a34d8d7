"""Main text of web pages by wrappers that are induced from all pages of a host.

The elements of a page form a tree. The trees of a host's pages are aligned by simple tree matching, which
gives the host's wrapper: one tree with a slot for every element that any of the pages has. Text that is the
same in a slot on most pages belongs to the template; what varies is particular to a page. Of that, menus,
adverts and the like are told by their elements' names.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkflow.session import materialize

#: Elements and whole words of class, id or role that mark text beside the article.
ASIDE_TAGS = frozenset("nav footer header aside button select dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promotion related reply replies respond search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())

#: Those of the words that mark a thread of comments, where each comment may be an article element of its own.
THREAD_WORDS = frozenset("comment comments disqus replies reply respond".split())

#: Elements whose content is no text of the page.
SILENT = "script|style|noscript|template|iframe|svg|textarea|title|object|canvas|math"

#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN_TAGS = frozenset(("article", "main"))

#: Elements that hold all of a page, whatever their names.
WHOLE_TAGS = frozenset(("html", "body"))

#: Headings stay where they are the same on every page but what follows them is not.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Text is template if it fills a slot on at least half of a host's different pages, and on this many. Fewer
#: pages cannot tell a template from a phrase that two articles share.
SUPPORT = 3

#: Trees that one task merges at a time into a wrapper. Hosts with more layouts take several steps.
FAN_IN = 64

#: In the tree, elements nested deeper than this count as part of the element around them.
DEEPEST = 40

_TOKENS = re.compile(rf"<!--.*?(?:-->|\Z)|<({SILENT})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.I | re.S)
_ATTRIBUTES = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)


class Node:
    """An element: whether its kind or names put it beside the article, and the element around it."""

    __slots__ = ("tag", "parent", "depth", "aside", "names", "main", "beside", "holds_text")

    def __init__(self, tag: str, parent: Node | None = None, aside: bool = False, names: frozenset = frozenset(), main: bool = False):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        self.aside, self.names, self.main = aside, names, main
        self.beside = self.holds_text = False


def parse(page: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The elements of a page and its blocks of text that are not beside the article, both in page order, each text with its element."""
    nodes = [Node("")]
    open_nodes, blocks, words, at, articles = [("", nodes[0])], [], [], 0, 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((open_nodes[-1][1], text))
        words.clear()

    for token in _TOKENS.finditer(page):
        words.append(page[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2), (token.group(3) or "").lower(), token.group(4)
        if not tag or tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        end_block()
        if closing:
            for k in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[k][0] == tag:
                    del open_nodes[k:]
                    break
        elif tag not in EMPTY:
            if open_nodes[-1][0] == "p" or open_nodes[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                open_nodes.pop()  # these end where the next block begins
            parent = open_nodes[-1][1]
            values = {k.lower(): a or b or c for k, a, b, c in reversed(_ATTRIBUTES.findall(attributes))} if attributes else {}
            starts = tag in MAIN_TAGS or "articlebody" in attributes.lower()
            if starts:
                # What holds an article is not beside it, whatever its name; only comments after one stay comments.
                for _, around in open_nodes:
                    around.names = around.names & THREAD_WORDS if articles else frozenset()
                articles += 1
            names = " ".join(values[k] for k in ("class", "id", "role") if k in values).lower()
            aside, marks = False, frozenset()
            if tag not in WHOLE_TAGS:
                aside = (tag in ASIDE_TAGS and not (tag == "header" and parent.main)
                         or values.get("hidden", "false").lower() != "false" or bool(_UNSEEN.search(values.get("style", ""))))
                # A form is one of the words, as some sites wrap the whole page in one.
                marks = (ASIDE_WORDS - {"header"} if parent.main else ASIDE_WORDS).intersection([*names.split(), *["form"] * (tag == "form")])
            nodes.append(Node(tag, parent, aside, marks, parent.main or starts))
            open_nodes.append((tag, nodes[-1]))
    words.append(page[at:])
    end_block()
    for node in nodes:  # only now, as an article clears the names of what holds it
        node.beside = node.aside or bool(node.names) or node.parent is not None and node.parent.beside
    return nodes, [(node, text) for node, text in blocks if not node.beside]


def main_text(page: str, template: Collection[int] = ()) -> str:
    """The blocks of the article in page order, with an empty line between them.

    ``template`` has the numbers of the blocks that belong to the host's template.
    """
    _, blocks = parse(page)
    template = set(template)
    for i in range(len(blocks) - 2, -1, -1):
        if i in template and i + 1 not in template and blocks[i][0].tag in HEADINGS:
            template.remove(i)
    kept = [(node.main, text) for i, (node, text) in enumerate(blocks) if i not in template]
    marked = any(inside for inside, _ in kept)
    return "\n\n".join(text for inside, text in kept if inside or not marked)


def layout(nodes: list[Node], blocks: list[tuple[Node, str]]) -> tuple[str, list[int]]:
    """The tree of the elements that hold text, and the place of each block in it.

    Of siblings with equal trees only the first is kept, so that articles of any length have the same
    layout. The tree is written in page order, as depth/tag for each element; places count from 0.
    """
    for node, _ in blocks:
        while node and not node.holds_text:
            node.holds_text, node = True, node.parent
    held = [node for node in nodes if node.holds_text]
    kinds: dict[tuple, int] = {}
    children: dict[Node, dict[int, None]] = {node: {} for node in held}
    kind_of = {}
    for node in reversed(held):  # elements come after those that hold them
        # The first child comes last here, so it is put last again to stand where the page has it first.
        kind_of[node] = kind = kinds.setdefault((node.tag, *children[node]), len(kinds))
        if node.parent and node.depth <= DEEPEST:
            children[node.parent].pop(kind, None)
            children[node.parent][kind] = None
    places: dict[Node, int] = {}
    known: dict[tuple[int, int], int] = {}
    tree = []
    for node in held:
        if node.depth > DEEPEST:
            places[node] = places[node.parent]
            continue
        key = (places[node.parent] if node.parent else -1, kind_of[node])
        if key not in known:
            known[key] = len(tree)
            tree.append(f"{node.depth}/{node.tag}")
        places[node] = known[key]
    return " ".join(tree), [places[node] for node, _ in blocks]


class Tree:
    """An element of a layout or wrapper with its place there."""

    __slots__ = ("tag", "place", "children")

    def __init__(self, tag: str, place: int):
        self.tag, self.place, self.children = tag, place, []


def read_tree(text: str) -> Tree:
    """The tree that ``layout`` or ``write_tree`` wrote."""
    path: list[Tree] = []
    for place, element in enumerate(text.split(" ")):
        depth, tag = element.split("/", 1)
        node = Tree(tag, place)
        del path[int(depth):]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


def write_tree(tree: Tree, depth: int = 0) -> str:
    """A tree as depth/tag for each element, in page order."""
    return " ".join([f"{depth}/{tree.tag}", *(write_tree(child, depth + 1) for child in tree.children)])


def match(one: Tree, other: Tree) -> tuple[int, list[tuple[Tree, Tree]]]:
    """Simple tree matching: the most elements that two trees share, and these pairs.

    Pairs have the same tag, their parents are a pair too, and siblings keep their order.
    """
    if one.tag != other.tag:
        return 0, []
    rows, columns = one.children, other.children
    inner = [[match(a, b) for b in columns] for a in rows]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in range(len(rows)):
        for j in range(len(columns)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + inner[i][j][0])
    pairs, i, j = [(one, other)], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += inner[i][j][1]
    return 1 + best[-1][-1], pairs


def merge(wrapper: Tree, other: Tree) -> None:
    """Add to a wrapper the elements of another tree that match none of its own, each behind its left neighbour."""
    pairs = match(wrapper, other)[1]
    partner = {theirs: ours for ours, theirs in pairs}
    for ours, theirs in pairs:
        at = 0
        for child in theirs.children:
            if child in partner:
                at = ours.children.index(partner[child]) + 1
            else:
                ours.children.insert(at, child)
                at += 1


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The layout of every page with text, and the places and hashes of its texts."""
    for batch in batches:
        found = []
        for i, page in enumerate(batch.column("html").to_pylist()):
            nodes, blocks = parse(page)
            if blocks:
                found.append((i, _number(max((text for _, text in blocks), key=len)), *layout(nodes, blocks), [_number(text) for _, text in blocks]))
        if found:
            rows, *columns = zip(*found)
            kinds = pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.record_batch([*(batch.column(c).take(pa.array(rows)) for c in ("page_id", "page", "host")), *map(pa.array, columns, kinds)],
                                  names=["page_id", "page", "host", "longest", "layout", "places", "texts"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = []
        for trees in batch.column("trees").to_pylist():
            first, *others = map(read_tree, sorted(trees, key=lambda tree: (-len(tree), tree)))
            for other in others:
                merge(first, other)
            wrappers.append(write_tree(first))
        yield pa.record_batch([batch.column("host"), pa.array(wrappers, pa.string())], names=["host", "tree"])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = []
        for text, tree in zip(batch.column("layout").to_pylist(), batch.column("tree").to_pylist()):
            pairs = match(read_tree(tree), read_tree(text))[1]
            slots.append([slot.place for slot, _ in sorted(pairs, key=lambda pair: pair[1].place)])
        yield pa.record_batch([*(batch.column(c) for c in ("host", "layout", "pages")), pa.array(slots, pa.list_(pa.int32()))],
                              names=["host", "layout", "pages", "slots"])


def host_wrappers(layouts: DataFrame) -> DataFrame:
    """One tree for each host (``host``, ``tree``) that has all elements of the host's layouts (``host``, ``layout``)."""
    trees = layouts.select("host", F.col("layout").alias("tree"))
    while not trees.groupBy("host").count().where("count > 1").isEmpty():
        parts = trees.groupBy("host").agg(F.ceil(F.count("*") / FAN_IN).alias("parts"))
        groups = trees.join(parts, "host").groupBy("host", F.pmod(F.xxhash64("tree"), "parts").alias("part"))
        trees = materialize(groups.agg(F.collect_set("tree").alias("trees")).mapInArrow(_merge, "host string, tree string"), "wrappers")
    return trees


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page, template or ()) for page, template in
                 zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, as page_id, url and text.

    Character references are decoded and white space within a block becomes one space. Pages without html
    and pages without an article give an empty text. Pages without a url share one template; repeated rows
    give equal texts, and other columns are ignored. Pages of a host with the same longest text count as
    copies of one. On hosts with one or two different pages, only the kinds and names of elements tell what
    is beside the article. A heading that all pages share stays if the text after it varies.
    """
    kind = dict(pages.dtypes)["page_id"]
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
                        F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))).alias("host"),
                        F.xxhash64("url", "html").alias("page"))
    read = materialize(rows.mapInArrow(
        _read, f"page_id {kind}, page long, host string, longest long, layout string, places array<int>, texts array<long>"), "page-blocks")
    different = materialize(read.groupBy("host", "longest").agg(
        F.min(F.struct("layout", "places", "texts")).alias("one")).select("host", "one.*"), "different-pages")
    sizes = different.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= SUPPORT)
    layouts = materialize(read.select("host", "layout").distinct().join(sizes, "host"), "layouts")
    slots = materialize(layouts.join(host_wrappers(layouts), "host").mapInArrow(
        _slots, "host string, layout string, pages long, slots array<int>"), "slots")

    fillings = F.zip_with("places", "texts", lambda place, text: F.xxhash64(F.get("slots", place), text))
    counts = (different.join(slots, ["host", "layout"]).select("host", "pages", F.explode(F.array_distinct(fillings)).alias("filling"))
              .groupBy("host", "pages", "filling").agg(F.count("*").alias("found")))
    # At most twice as many texts as a page has stand on half of the pages.
    constant = (counts.where((F.col("found") >= SUPPORT) & (2 * F.col("found") >= F.col("pages")))
                .groupBy("host").agg(F.collect_list("filling").alias("constant")))
    numbers = F.filter(F.sequence(F.lit(0), F.size("texts") - 1), lambda i: F.array_contains("constant", F.get(fillings, i)))
    template = materialize(
        read.join(slots, ["host", "layout"]).join(constant, "host").withColumn("template", numbers).where(F.size("template") > 0)
        .groupBy(F.col("page_id").alias("of_id"), F.col("page").alias("of_page")).agg(F.first("template").alias("template")), "template-blocks")
    found = rows.join(template, F.col("page_id").eqNullSafe(F.col("of_id")) & (F.col("page") == F.col("of_page")), "left")
    return found.select("page_id", "url", "html", "template").mapInArrow(_extract, f"page_id {kind}, url string, text string")
