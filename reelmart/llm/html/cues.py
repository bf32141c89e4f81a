"""Extract model features for each DOM node. The words of the text are not used as features."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache

from reelmart.llm.html.dom import HEADING_TAGS, TEXT, Node

NUM_FEATURES = 1 << 14

# Common keywords in class, id and role attributes, grouped by the role they usually indicate.
ROLE_WORDS = {
    "content": "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags toolbar",
    "header": "brand branding header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement banner promo promotion sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "social": "follow share sharing social",
    "comments": "comment comments discussion feedback replies reply respond responses thread",
}
ROLE_OF_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
ROLE_OF_TAG = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "search": "form",
}
MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", TEXT}


@lru_cache(maxsize=1 << 14)
def roles(tag: str, names: str) -> frozenset[str]:
    """Infer an element's roles from its tag and attribute values.

    For example, "comment-content" maps only to "comments", and "has-sidebar" maps to no role.
    """
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", MODIFIER.sub("", names))
    matched_roles = {
        ROLE_OF_TAG.get(tag),
        *(ROLE_OF_WORD.get(word.lower()) for word in words),
    } - {None}
    return frozenset(matched_roles - {"content"} or matched_roles)


def extract_node_features(nodes: list[Node]) -> list[list[int]]:
    """Return the hashed feature indices of each node."""
    node_roles = [roles(node.tag, node.names) for node in nodes]
    non_link_chars = max(nodes[0].size - nodes[0].linked, 1)
    regions = _settings(nodes, node_roles)
    content_root = _find_content_root(nodes, regions)
    headline = _find_headline(nodes, regions)
    rel_to_content = _relative_positions(nodes, content_root)
    rel_to_headline = _relative_positions(nodes, headline)
    rel_to_article = _relative_positions(
        nodes, _find_article_container(nodes, content_root, rel_to_headline)
    )
    has_content_markup = "content" in regions
    sibling_counts = Counter((node.parent, node.tag, node.names) for node in nodes)

    feature_indices = []
    for idx, node in enumerate(nodes):
        kind = (
            "text"
            if node.tag == TEXT
            else "paragraph" if node.tag in PARAGRAPH_TAGS else "box"
        )
        link_density_bin = -(-4 * node.linked // max(node.size, 1))
        length_bin = min(node.size.bit_length(), 11)
        text_share_bin = min(
            (32 * (node.size - node.linked) // non_link_chars).bit_length(), 5
        )
        is_boilerplate = bool(node_roles[idx] - {"content", "header"})
        features = [
            ("tag", node.tag),
            ("links", kind, link_density_bin),
            ("length", kind, length_bin),
            ("share", kind, text_share_bin),
            ("setting", kind, regions[idx], has_content_markup),
            ("heart", kind, rel_to_content[idx]),
            ("headline", kind, rel_to_headline[idx]),
            ("story", kind, rel_to_article[idx]),
            ("story setting", rel_to_article[idx], regions[idx], node.tag),
            ("story headline", rel_to_article[idx], regions[idx], rel_to_headline[idx]),
            ("twins", kind, min(sibling_counts[node.parent, node.tag, node.names], 3)),
            ("furniture", is_boilerplate, rel_to_content[idx] == "above"),
            *[("role", role) for role in node_roles[idx]],
        ]
        if node.text:
            features.append(("sentence", node.text[-1] in ".!?。…"))
        feature_indices.append(sorted(map(_hash_feature, features)))
    return feature_indices


def extract_marked_text(nodes: list[Node]) -> str:
    """Return the text of the primary `article` element, falling back to `main`, without marked-up boilerplate."""
    regions = _settings(nodes, [roles(node.tag, node.names) for node in nodes])
    path = _path_to_root(nodes, _find_content_root(nodes, regions))
    container = next(
        (idx for tag in ("article", "main") for idx in path if nodes[idx].tag == tag),
        None,
    )
    annotated = zip(nodes, _relative_positions(nodes, container), regions)
    return "\n".join(
        node.text
        for node, *context in annotated
        if node.text and context == ["within", "content"]
    )


@lru_cache(maxsize=NUM_FEATURES)
def _hash_feature(cue: tuple) -> int:
    return zlib.crc32(repr(cue).encode()) % NUM_FEATURES


def _settings(nodes: list[Node], node_roles: list[frozenset[str]]) -> list[str]:
    """Classify each node's region from the markup: "furniture" (boilerplate), "header", "content" or "plain".

    An element that contains the first unlinked `h1` and most of the page, such as a form, is treated as a layout
    wrapper rather than boilerplate.
    """
    first_heading = next(
        (idx for idx, node in enumerate(nodes) if node.tag == "h1" and not node.linked),
        None,
    )
    regions = []
    for node, role_set, position in zip(
        nodes, node_roles, _relative_positions(nodes, first_heading)
    ):
        parent_region = regions[node.parent] if regions else "plain"
        is_layout = position == "above" and 2 * node.size > nodes[0].size
        if parent_region == "furniture" or (
            role_set - {"content", "header"} and not is_layout
        ):
            regions.append("furniture")
        elif "content" in role_set or parent_region == "content":
            regions.append("content")
        else:
            regions.append("header" if "header" in role_set else parent_region)
    return regions


def _find_content_root(nodes: list[Node], regions: list[str]) -> int:
    """Find the element whose paragraphs have the most non-link text outside boilerplate, weighted by region.

    Scores propagate up through wrappers that contain only a single paragraph.
    """
    region_weights = {"content": 4, "plain": 1, "header": 0, "furniture": 0}
    scores = Counter({0: 0})
    for node, region in zip(nodes[1:], regions[1:]):
        if node.tag in PARAGRAPH_TAGS and nodes[node.parent].tag not in PARAGRAPH_TAGS:
            score = (
                region_weights[region]
                * (node.size - node.linked)
                * (8 if node.tag == "h1" else 1)
            )
            current = node
            while current.parent >= 0 and current.size == node.size:
                scores[current.parent] += score
                current = nodes[current.parent]
    return max(scores, key=lambda idx: (scores[idx], idx if scores[idx] else -idx))


def _find_article_container(
    nodes: list[Node], content_root: int, rel_to_headline: list[str]
) -> int:
    """Find the content root's enclosing `article`, falling back to its lowest common ancestor with the headline."""
    path = _path_to_root(nodes, content_root)
    common_ancestor = next(
        idx for idx in path if rel_to_headline[idx] in ("above", "absent")
    )
    return next((idx for idx in path if nodes[idx].tag == "article"), common_ancestor)


def _find_headline(nodes: list[Node], regions: list[str]) -> int | None:
    region_priority = ["content", "plain"]
    headings = [
        idx
        for idx, node in enumerate(nodes)
        if node.tag == "h1" and regions[idx] in region_priority
    ]
    return min(
        headings,
        key=lambda idx: (region_priority.index(regions[idx]), nodes[idx].linked > 0),
        default=None,
    )


def _relative_positions(nodes: list[Node], reference_idx: int | None) -> list[str]:
    """Return each node's position relative to the reference node."""
    if reference_idx is None:
        return ["absent"] * len(nodes)
    positions = ["before"] * reference_idx + ["at"]
    for node in nodes[reference_idx + 1 :]:
        positions.append(
            "within" if positions[node.parent] in ("at", "within") else "after"
        )
    for idx in _path_to_root(nodes, reference_idx)[1:]:
        positions[idx] = "above"
    return positions


def _path_to_root(nodes: list[Node], idx: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = [idx]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path
