"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, weighted up where links are rare and down where they are frequent. The
node with the largest sum of child densities is the core content node. The minimum density on the path from that
node to the body is the threshold that other subtrees must reach to count as content.

Density alone cannot distinguish a long footer or comment from a short article, so elements that the markup
identifies as boilerplate contribute their tags but not their text.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.llm.batches import limit_batch_bytes, iter_slices
from speedmend.llm.columns import null_as_empty
from speedmend.llm.furniture import find_boilerplate
from speedmend.llm.html_tree import (
    Node,
    find_nodes_containing_tag,
    select_with_descendants,
    parse_blocks,
)

# Text nodes and prose elements, as opposed to layout elements.
_PROSE_TAGS = frozenset(["", *"blockquote dl figure ol p pre table ul".split()])
# Minimum density sum for an additional content subtree, as a fraction of the core node's.
_MIN_SUBTREE_FRACTION = 0.25
# If a page has a main element or an <article> with an <h1>, density sums outside them are scaled by this factor.
_OUTSIDE_FRACTION = 0.1
# A block with multiple links is a link list if they make up more than this fraction of its text.
_LINK_DENSITY_THRESHOLD = 0.7
_SLICE_BYTES = 1 << 20


class _Weight:
    """Character, link and tag counts aggregated over a node's subtree."""

    def __init__(
        self, node: Node, child_weights: list["_Weight"], include_text: bool
    ) -> None:
        self.chars = len(node.text)
        self.link_chars = node.link_chars
        self.links = node.links
        self.tags = node.links
        for child, weight in zip(node.children, child_weights):
            self.chars += weight.chars
            self.link_chars += weight.link_chars
            self.links += weight.links
            self.tags += weight.tags + bool(child.tag)
        if not include_text:
            self.chars = self.link_chars = self.links = 0

    def density(self, page_link_density: float) -> float:
        """Compute the composite text density. Zero counts are clamped to one, as in the paper."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        non_link_chars = max(self.chars - self.link_chars, 1)
        link_penalty = (
            self.chars / non_link_chars * self.link_chars
            + page_link_density * self.chars
        )
        inverse_link_ratio = (
            self.chars / max(self.link_chars, 1) * tags / max(self.links, 1)
        )
        return (
            self.chars
            / tags
            * math.log(inverse_link_ratio, math.log(max(link_penalty, 1) + math.e))
        )


def _compute_node_weights(
    nodes: list[Node], boilerplate: set[Node]
) -> dict[Node, _Weight]:
    weights = {}
    for node in reversed(nodes):
        weights[node] = _Weight(
            node, [weights[child] for child in node.children], node not in boilerplate
        )
    return weights


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _find_dense_subtrees(
    nodes: list[Node], density: dict[Node, float]
) -> tuple[set[Node], float]:
    """Return the content subtree roots and the density threshold (the minimum from the core node to the body)."""
    density_sum = dict.fromkeys(nodes, 0.0)
    best_in_subtree = {node: node for node in nodes}
    for node in nodes[1:]:
        # A text node with no siblings is treated as the parent element itself, not as a child.
        if node.tag or len(node.parent.children) > 1:
            density_sum[node.parent] += density[node]
    titled_articles = {
        node for node in find_nodes_containing_tag(nodes, "h1") if node.tag == "article"
    }
    if semantic_content := select_with_descendants(
        nodes, lambda node: node.is_main or node in titled_articles
    ):
        for node in set(nodes) - semantic_content:
            density_sum[node] *= _OUTSIDE_FRACTION
    for node in reversed(nodes[1:]):
        if (
            density_sum[best_in_subtree[node]]
            >= density_sum[best_in_subtree[node.parent]]
        ):
            best_in_subtree[node.parent] = best_in_subtree[node]

    core = best_in_subtree[nodes[0]]
    path = list(_path_to_body(core))
    threshold = min(density[node] for node in path)
    # For a short article, the largest density sum may belong to an enclosing layout element.
    articles = (
        select_with_descendants(nodes, lambda node: node is core) & titled_articles
    )
    candidates = articles if len(articles) == 1 else path
    container = next(
        (node for node in candidates if node.tag == "article" or node.is_main), nodes[0]
    )
    if container.tag == "article":
        return {container}, threshold
    subtree = select_with_descendants(nodes, lambda node: node is container)
    roots = {
        best_in_subtree[node]
        for node in subtree
        - select_with_descendants(nodes, lambda node: density[node] < threshold)
    }
    return {
        root
        for root in roots
        if density_sum[root] >= _MIN_SUBTREE_FRACTION * density_sum[core]
    }, threshold


def _add_adjacent_content(
    nodes: list[Node], roots: set[Node], is_dense: Callable[[Node], bool]
) -> set[Node]:
    """Extend the content roots with preceding headings and sibling prose, which may be too short to be dense."""
    roots, nodes_with_text, nodes_with_h1 = (
        set(roots),
        set(nodes),
        find_nodes_containing_tag(nodes, "h1"),
    )
    for node in reversed(nodes):
        children = [child for child in node.children if child in nodes_with_text]
        if root_indices := [i for i, child in enumerate(children) if child in roots]:
            content_tags = _PROSE_TAGS | (
                {"section"} & {children[i].tag for i in root_indices}
            )
            roots.update(
                child for child in children[: root_indices[-1]] if child.is_heading
            )
            # An <h1> wrapper directly under the body, or next to content with its own <h1>, holds the site name.
            if node.parent and nodes_with_h1.isdisjoint(
                children[i] for i in root_indices
            ):
                roots.update(
                    [
                        child
                        for child in children[: root_indices[0]]
                        if child in nodes_with_h1
                    ][-1:]
                )
            roots.update(
                child
                for child in children
                if child.tag in content_tags and (node.parent or is_dense(child))
            )
            if roots.issuperset(children):
                roots.add(node)
    return roots


def main_text(html: str) -> str:
    """Return a page's content blocks in document order, joined by single spaces, or an empty string if it has none."""
    nodes = parse_blocks(html)
    weights = _compute_node_weights(nodes, find_boilerplate(nodes))
    page_weight = weights[nodes[0]]
    if page_weight.link_chars == page_weight.chars:
        return ""
    nodes = [node for node in nodes if weights[node].chars]
    density = {
        node: weights[node].density(page_weight.link_chars / page_weight.chars)
        for node in nodes
    }
    roots, threshold = _find_dense_subtrees(nodes, density)
    roots = _add_adjacent_content(nodes, roots, lambda node: density[node] >= threshold)

    def is_link_list(node: Node) -> bool:
        weight = weights[node]
        return (
            density[node] < threshold
            and weight.links > 1
            and weight.link_chars > _LINK_DENSITY_THRESHOLD * weight.chars
        )

    content = select_with_descendants(
        nodes, roots.__contains__
    ) - select_with_descendants(nodes, is_link_list)
    return " ".join(node.text for node in nodes if node.text and node in content)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main content as `text`, excluding menus, notices, adverts, comments, scripts and markup.

    Pages are parsed in full, regardless of length, nesting depth or malformed markup. Rows are processed
    independently, so there is no shuffle and duplicates get the same result. Pages that are null, empty or contain
    only boilerplate or links produce an empty string. Ties for the core node go to the first in document order.
    Empty input gives empty output. An existing `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        text_chunks = (
            map(main_text, chunk.to_pylist())
            for chunk in iter_slices(html_batch, _SLICE_BYTES)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in text_chunks])

    limit_batch_bytes(pages.sparkSession)
    return pages.withColumn("text", extract(F.make_valid_utf8(null_as_empty(html))))
