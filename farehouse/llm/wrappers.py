"""Extract the main text of web pages using wrapper induction.

Pages from the same host share a template. Their DOM trees are aligned by simple tree matching (Yang) into a wrapper, a
tree of slots that is extended with each unmatched node (Zhai and Liu). Nodes with the same text on nearly all pages
belong to the template. Slots that vary are content, unless their role or link density identifies them as boilerplate
such as menus, ads or comments, which also differs from page to page.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from farehouse.llm.dom import Node, is_hidden, parse
from farehouse.llm.frames import (
    find_skewed_keys,
    per_text,
    sanitize_text,
    aggregate_for_join,
    with_split_counts,
)
from farehouse.llm.urls import url_host
from farehouse.operators.scratch import materialize, materialized

COHORT_PAGES = 64
# Fixed overhead added to each page's size, so that a single limit caps both a cohort's page count and its bytes.
_PAGE_BYTES = 2**17

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Layout elements, as opposed to text elements such as paragraphs, lists and quotes.
_CONTAINER_TAGS = frozenset(
    "article body center div form main section table tbody td tr".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_CONSTANT_SHARE = 0.9
# Two articles may share a line by chance, so text inside an article must repeat on more pages to count as template.
_LEAST_PAGES, _LEAST_PAGES_IN_TEXT = 2, 5
_NO_TEMPLATE = math.inf
_TEASER_SHARE = 0.25
_MENU_LINK_SHARE = 0.5
_MAIN_CONTENT_SHARE = 0.8


class Shape(NamedTuple):
    """The structure of a subtree without its text. Siblings with the same shape are deduplicated."""

    label: str
    children: tuple["Shape", ...] = ()


class Slot:
    """A wrapper node, with text and link character counts accumulated across pages."""

    def __init__(self, label: str):
        self.label = label
        self.children: list[Slot] = []
        self.chars = self.linked = 0


class Placement(NamedTuple):
    """The slot that a shape is aligned to, and the placements of its children."""

    slot: Slot
    children: dict[Shape, "Placement"]


class HostStats(NamedTuple):
    """A host's distinct page count and its page count per content hash. Non-constant hashes may be omitted."""

    pages: int
    pages_with: Counter[int]


class _Chain(NamedTuple):
    """A linked list of matched child pairs: the last pair, the preceding chain, and the total matched node count."""

    row: int
    column: int
    before: "_Chain | None"
    nodes: int

    def rank(self) -> tuple[int, int]:
        return self.nodes, -self.row


def match_trees(slot: Slot, shape: Shape) -> tuple[int, list[tuple[int, int]]]:
    """Run simple tree matching. Return the size of the largest order-preserving match and its child index pairs.

    Only children with equal labels are compared, and only the breakpoints in the last row of the dynamic programming
    table are stored: the best chain up to each column. This avoids quadratic time and memory when there are thousands
    of dissimilar siblings.
    """
    if slot.label != shape.label or not shape.children:
        return int(slot.label == shape.label), []
    columns_by_label = defaultdict(list)
    best_chains = [_Chain(-1, -1, None, 0)]
    for column, child in enumerate(shape.children):
        columns_by_label[child.label].append(column)
    for row, child_slot in enumerate(slot.children):
        for column in reversed(columns_by_label[child_slot.label]):
            start = bisect_left(best_chains, column, key=attrgetter("column"))
            prev_chain, (num_matched, _) = best_chains[start - 1], match_trees(
                child_slot, shape.children[column]
            )
            chain = _Chain(row, column, prev_chain, prev_chain.nodes + num_matched)
            end = bisect_right(best_chains, chain.rank(), start, key=_Chain.rank)
            if end == len(best_chains) or best_chains[end].column > column:
                best_chains[start:end] = [chain]
    pairs, chain = [], best_chains[-1]
    while chain.before:
        pairs.append((chain.row, chain.column))
        chain = chain.before
    return best_chains[-1].nodes + 1, pairs[::-1]


def _align_shape(slot: Slot, shape: Shape) -> Placement:
    """Align a shape with a slot. Each unmatched child gets a new slot, inserted after its left sibling's."""
    matched_slots = {
        column: slot.children[row] for row, column in match_trees(slot, shape)[1]
    }
    placements, position = {}, 0
    for column, child in enumerate(shape.children):
        if column in matched_slots:
            position = slot.children.index(matched_slots[column], position)
        else:
            slot.children.insert(position, Slot(child.label))
        placements[child] = _align_shape(slot.children[position], child)
        position += 1
    return Placement(slot, placements)


def _stable_hash(text: str) -> int:
    """Hash a string consistently across processes. The built-in `hash` is salted for strings, but not int tuples."""
    return (
        int.from_bytes(
            blake2b(text.encode(errors="surrogatepass"), digest_size=8).digest()
        )
        if text
        else 0
    )


class _ContentNode:
    """A DOM node that contains text, with statistics aggregated over its subtree."""

    def __init__(self, node: Node):
        self.tag = node.tag
        self.text = node.text
        attributes = node.attributes
        self.children = [
            child for child in map(_ContentNode, node.children) if child.chars
        ]
        self.chars = len(node.text)
        self.linked = node.linked
        self.has_headline = node.tag == "h1"
        self.is_main = self.has_main = (
            node.tag in ("article", "main") or attributes.get("role") == "main"
        )
        for child in self.children:
            self.chars += child.chars
            self.linked += child.linked
            self.has_headline |= child.has_headline
            self.has_main |= child.has_main
        self.content = hash(
            (_stable_hash(node.text), *[child.content for child in self.children])
        )
        self.slot: Slot | None = None
        self.filling: int | None = None
        self.is_side = node.tag in _BOILERPLATE_TAGS
        label = node.tag
        self.is_header = node.tag == "header"
        if attributes:
            names = f"{attributes.get('class', '')} {attributes.get('id', '') if node.tag in _CONTAINER_TAGS else ''}"
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]
            is_boilerplate = attributes.get(
                "role"
            ) in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(words)
            self.is_side |= is_boilerplate or is_hidden(attributes)
            self.is_header |= "header" in words
            label = ".".join([node.tag, *words[: node.tag != "body"]])
        self.shape = Shape(
            label, tuple(dict.fromkeys([child.shape for child in self.children]))
        )


def _assign_content_hashes(
    node: _ContentNode, hashes: set[int], parent_path_hash: int = 0
) -> set[int]:
    """Set each node's `filling` to a hash of its content and its label path from the root, and add it to `hashes`."""
    path_hash = hash((parent_path_hash, _stable_hash(node.shape.label)))
    node.filling = hash((path_hash, node.content))
    hashes.add(node.filling)
    for child in node.children:
        _assign_content_hashes(child, hashes, path_hash)
    return hashes


def _wraps_article(node: _ContentNode, page: _ContentNode) -> bool:
    """Return whether a node contains the article, which overrides hints like a form tag or a `with-sidebar` class."""
    has_most_text = 2 * node.chars > page.chars
    if node.has_headline:
        return node.has_main or has_most_text
    return node.has_main and has_most_text and not page.has_headline


def _is_menu(node: _ContentNode) -> bool:
    """Return whether a node has multiple children whose slots all contain mostly link text across pages."""
    items = [] if node.has_main or node.has_headline else node.children
    return len(items) > 1 and all(
        item.slot.linked > _MENU_LINK_SHARE * item.slot.chars for item in items
    )


def _remove_boilerplate(
    node: _ContentNode, page: _ContentNode, in_main: bool = False
) -> None:
    """Remove boilerplate nodes, even if they vary between pages. Keep the article's own header and link lists."""

    def is_boilerplate(candidate: _ContentNode) -> bool:
        if in_main:
            return candidate.is_side or (
                candidate.is_header and not candidate.has_headline
            )
        return candidate.tag != "body" and (
            candidate.is_side or candidate.is_header or _is_menu(candidate)
        )

    node.children = [
        child
        for child in node.children
        if not is_boilerplate(child) or _wraps_article(child, page)
    ]
    for child in node.children:
        _remove_boilerplate(child, page, in_main or child.is_main)


class PageTemplate:
    """A template induced from one host's pages. Pages with identical text count once, so they do not appear constant.

    If `pages` is only a subset of the host's pages, pass `host_stats` computed over all of them.
    """

    def __init__(self, pages: Sequence[str], host_stats: HostStats | None = None):
        self._roots = [_ContentNode(parse(html)) for html in pages]
        root = Slot("html")
        placements = {}
        hashes = defaultdict(set)
        for page in self._roots:
            if page.shape not in placements:
                placements[page.shape] = _align_shape(root, page.shape)
            self._fill(page, placements[page.shape])
            if page.chars:
                _assign_content_hashes(page, hashes[page.content])
        self._census = host_stats or HostStats(
            len(hashes), Counter(key for keys in hashes.values() for key in keys)
        )

    def _fill(self, node: _ContentNode, placement: Placement) -> None:
        node.slot = slot = placement.slot
        slot.chars += node.chars
        slot.linked += node.linked
        for child in node.children:
            self._fill(child, placement.children[child.shape])

    def _is_constant(self, node: _ContentNode, min_pages: float) -> bool:
        return self._census.pages_with[node.filling] >= max(
            min_pages, _CONSTANT_SHARE * self._census.pages
        )

    def _leaves(self, node: _ContentNode, min_pages: float) -> Iterator[_ContentNode]:
        """Yield the text blocks under a node, skipping subtrees that are constant on at least `min_pages` pages."""
        for child in node.children:
            if not self._is_constant(child, min_pages):
                yield from (child,) if child.text else self._leaves(child, min_pages)

    def _weight(self, node: _ContentNode, min_pages: float) -> int:
        return sum(leaf.chars - leaf.linked for leaf in self._leaves(node, min_pages))

    def _declared(self, node: _ContentNode) -> list[_ContentNode]:
        """Return the `article` elements in a subtree, falling back to its main region."""
        if node.tag == "article":
            return [node]
        regions = [
            region
            for child in node.children
            if child.has_main
            for region in self._declared(child)
        ]
        return regions or [node] * node.is_main

    def _densest(self, node: _ContentNode) -> _ContentNode:
        """Return the innermost container that holds most of the non-template text and the headline, if any."""
        min_weight = _MAIN_CONTENT_SHARE * self._weight(node, _LEAST_PAGES)
        while min_weight:
            candidates = (
                child for child in node.children if child.tag in _CONTAINER_TAGS
            )
            candidates = (
                child
                for child in candidates
                if self._weight(child, _LEAST_PAGES) >= min_weight
            )
            child = next(candidates, None)
            if child is None or any(sibling.tag == "h1" for sibling in node.children):
                break
            node = child
        return node

    def _articles(self, page: _ContentNode) -> list[_ContentNode]:
        """Return the article or main regions, unless they are teasers with no headline and little of the text."""
        regions = self._declared(page)
        weight = sum(self._weight(region, _NO_TEMPLATE) for region in regions)
        is_teaser = weight < _TEASER_SHARE * self._weight(page, _LEAST_PAGES)
        return (
            []
            if is_teaser and not any(region.has_headline for region in regions)
            else regions
        )

    def _blocks(self, page: _ContentNode) -> Iterator[_ContentNode]:
        _remove_boilerplate(page, page)
        articles = self._articles(page)
        for article in articles:
            # A mostly constant article was republished under many URLs, so do not treat it as template text.
            is_reprint = 2 * self._weight(article, _LEAST_PAGES_IN_TEXT) < self._weight(
                article, _NO_TEMPLATE
            )
            yield from self._leaves(
                article, _NO_TEMPLATE if is_reprint else _LEAST_PAGES_IN_TEXT
            )
        if not articles:
            region = self._densest(page)
            yield from self._leaves(
                region,
                _LEAST_PAGES if self._weight(region, _LEAST_PAGES) else _NO_TEMPLATE,
            )

    def main_texts(self) -> list[str]:
        return [
            "\n".join(block.text for block in self._blocks(page))
            for page in self._roots
        ]


def _hash_page_contents(pages: pa.Array) -> pa.Array:
    roots = (_ContentNode(parse(html)) for html in pages.to_pylist())
    page_hashes = [
        (root.content, list(_assign_content_hashes(root, set())) if root.chars else [])
        for root in roots
    ]
    return pa.array(
        page_hashes,
        pa.struct({"content": pa.int64(), "fillings": pa.list_(pa.int64())}),
    )


def _compute_host_stats(host_pages: DataFrame) -> DataFrame:
    """Count each host's distinct `pages` and collect the hashes found on nearly all of them as `constants`.

    The HTML itself is not shuffled.
    """
    page = per_text(
        "html", "content long, fillings array<long>", lambda: _hash_page_contents
    )
    page_hashes = (
        host_pages.select("host", page.alias("page"))
        .select("host", "page.*")
        .where("size(fillings) > 0")
    )
    content_hashes = array_distinct(flatten(collect_set("fillings"))).alias("fillings")
    with materialized(
        page_hashes.groupBy("host", "content").agg(content_hashes).drop("content")
    ) as deduped:
        counts = (
            deduped.select("host", explode("fillings").alias("filling"))
            .groupBy("host", "filling")
            .count()
        )
        counts = counts.join(
            aggregate_for_join(deduped, ["host"], count("*").alias("pages")), "host"
        )
        constants = counts.where(
            col("count") >= _CONSTANT_SHARE * col("pages")
        ).groupBy("host", "pages")
        return materialize(
            constants.agg(collect_list(struct("filling", "count")).alias("constants"))
        )


def _extract_cohort_text(cohort: pa.Table, hosts: pa.Table) -> pa.Table:
    pages = cohort["html"].to_pylist()
    host_stats = None
    for host in hosts.to_pylist():
        host_stats = HostStats(
            host["pages"],
            Counter({row["filling"]: row["count"] for row in host["constants"]}),
        )
    distinct_pages = sorted(set(pages))
    texts = dict(
        zip(distinct_pages, PageTemplate(distinct_pages, host_stats).main_texts())
    )
    return cohort.select(["id", "url"]).append_column(
        "text", pa.array([texts[html] for html in pages], pa.string())
    )


def main_texts(
    pages: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Return each input row's id, URL, main `text` (one line per block) and text length as `n_chars`.

    Each host's pages are hash-partitioned into cohorts of about `cohort_pages`, fewer if the pages are large, and each
    cohort induces its own wrapper. This uses every page while distributing hosts of any size across the cluster.
    Template text is detected over all of a host's pages, so hosts with multiple cohorts need an extra scan first.

    Null, empty and textless pages produce empty text, and long pages are not truncated. A host's only page is filtered
    by roles and link density alone. Pages without a usable URL are grouped as one host. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    host_pages = pages.select(id_column, url, sanitize_text(html), url_host(url)).toDF(
        "id", "url", "html", "host"
    )
    weight = octet_length("html") + _PAGE_BYTES
    skewed_hosts = find_skewed_keys(
        host_pages, "host", weight, cohort_pages * _PAGE_BYTES, materialize
    )
    salted = with_split_counts(host_pages, skewed_hosts).withColumn(
        "cohort", pmod(xxhash64("id", "url", "html"), "parts")
    )
    output_schema = host_pages.select(
        "id", "url", lit(None).cast("string").alias("text")
    ).schema
    cohort_ids = explode(sequence(lit(0), col("parts") - 1))
    host_stats = with_split_counts(
        _compute_host_stats(salted.where("parts > 1")), skewed_hosts
    ).withColumn("cohort", cohort_ids)
    cohorts = salted.groupBy("host", "cohort").cogroup(
        host_stats.groupBy("host", "cohort")
    )
    extracted = cohorts.applyInArrow(_extract_cohort_text, output_schema)
    return extracted.toDF(id_column, url, "text").withColumn(
        "n_chars", length("text").cast("long")
    )
