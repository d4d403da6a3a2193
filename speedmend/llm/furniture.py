"""Detect boilerplate from HTML markup: menus, notices, ads, forms and user comments."""

import re
from collections import Counter

from speedmend.llm.html_tree import (
    ADVERT_WORDS,
    Node,
    find_nodes_containing_tag,
    is_hidden,
    select_with_ancestors,
    select_with_descendants,
    tokenize_names,
)

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer "
    "discussion footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply respond responses share sidebar signup social subscribe toolbar topbar widget".split()
)
# Class keywords that indicate an article. An article's header is content, unlike the site header.
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
# Comment thread headings, such as "12 Comments" or "Leave a reply".
_THREAD_TITLE = re.compile(
    r"(?P<before>\d+ )?(?:(?:readers?'?|user) )?(?:comments?|responses|replies|kommentare|commentaires|comentarios)"
    r"(?P<after> ?\(\d+\))?:?|(?P<invitation>(?:leave|add|post) a (?:reply|comment))",
    re.IGNORECASE,
)
_BODY_TEXT_TAGS = frozenset(["", "p", "pre"])


def _find_comment_threads(nodes: list[Node]) -> set[Node]:
    """Return comment thread headings and their following siblings, up to the next heading of equal or higher rank.

    A plain "Comments" heading followed by body text is treated as a section of the article.
    """
    thread_nodes = set()
    for parent in nodes:
        heading = None
        for i, node in enumerate(parent.children):
            if node.is_heading and (heading is None or node.tag <= heading.tag):
                match = node.tag != "h1" and _THREAD_TITLE.fullmatch(node.own_text)
                precedes_body_text = any(
                    sibling.tag in _BODY_TEXT_TAGS
                    for sibling in parent.children[i + 1 : i + 2]
                )
                heading = (
                    node
                    if match and (match.lastgroup or not precedes_body_text)
                    else None
                )
            if heading:
                thread_nodes.add(node)
    return thread_nodes


def _find_nested_replies(nodes: list[Node]) -> set[Node]:
    """Return articles nested in an article that has its own paragraphs, the HTML convention for comments."""
    article_nodes = select_with_descendants(nodes, lambda node: node.tag == "article")
    nested_nodes = select_with_descendants(
        nodes, lambda node: node.tag == "article" and node.parent in article_nodes
    )
    if not nested_nodes:
        return nested_nodes
    content_nodes = select_with_ancestors(
        nodes, lambda node: node.tag == "p" and node not in nested_nodes
    ) & find_nodes_containing_tag(nodes, "h1")
    main_article_nodes = select_with_descendants(
        nodes, lambda node: node.tag == "article" and node in content_nodes
    )
    return {
        node for node in nested_nodes & main_article_nodes if node.tag == "article"
    } - find_nodes_containing_tag(nodes, "h1")


def _is_article(node: Node) -> bool:
    has_article_class = "class" in node.attributes and not _ARTICLE_WORDS.isdisjoint(
        tokenize_names(node.attributes["class"])
    )
    return has_article_class or node.tag == "article" or node.is_main


def _is_anchor(node: Node) -> bool:
    """Check whether the node's id is a heading slug, as in <section id="related-work"><h2>Related work</h2><p>."""
    if node.tag == "section" and any(child.tag == "p" for child in node.children):
        heading = node.children[0]
    else:
        heading = node
    return heading.is_heading and tokenize_names(
        node.attributes.get("id", "")
    ) == tokenize_names(heading.own_text)


def _find_content_wrappers(nodes: list[Node]) -> set[Node]:
    """Return nodes that wrap the main content, whose names only describe layout, e.g. <div class="sidebar-left">."""
    char_counts = Counter()
    for node in reversed(nodes):
        char_counts[node] += len(node.text)
        char_counts[node.parent] += char_counts[node]
    content_nodes = find_nodes_containing_tag(nodes, "h1") & find_nodes_containing_tag(
        nodes, "p"
    )
    large_nodes = {
        node for node in content_nodes if 2 * char_counts[node] > char_counts[nodes[0]]
    }
    return (
        large_nodes
        | select_with_ancestors(nodes, lambda node: node.is_main)
        | (content_nodes & find_nodes_containing_tag(nodes, "article"))
    )


def find_boilerplate(nodes: list[Node]) -> set[Node]:
    """Return a page's boilerplate nodes and their descendants."""
    article_nodes = select_with_descendants(nodes, _is_article)
    wrappers = _find_content_wrappers(nodes)
    thread_nodes = _find_comment_threads(nodes) | _find_nested_replies(nodes)

    def is_boilerplate(node: Node) -> bool:
        if node.tag in _BOILERPLATE_TAGS or (
            node.tag == "header" and node not in article_nodes
        ):
            return node.tag != "form" or node not in wrappers
        if node in thread_nodes and node not in wrappers:
            return True
        if not node.attributes:
            return False
        if (
            is_hidden(node.attributes)
            or node.attributes.get("role", "").lower() in _BOILERPLATE_ROLES
        ):
            return True
        attribute_names = (
            ("class", "itemprop") if _is_anchor(node) else ("class", "itemprop", "id")
        )
        tokens = tokenize_names(
            " ".join(node.attributes.get(name, "") for name in attribute_names)
        )
        is_site_header = "header" in tokens and node not in article_nodes
        return (
            is_site_header or not _BOILERPLATE_WORDS.isdisjoint(tokens)
        ) and node not in wrappers

    return select_with_descendants(nodes, is_boilerplate)
