"""Language-independent DOM node features for the content model.

Features are not hard-coded rules: the model learns the magnitude and sign of each one's weight.
"""

import math
import re
from collections import Counter
from functools import lru_cache

from tillhouse.llm.dom import TEXT, Node

# Keywords that commonly identify a page section in an element's tag, class, id or role.
_HINT_PATTERNS = {
    "article": r"\b(article|content|entry|main|post|story|text|body|prose)",
    "header": r"header|\bhead\b|banner|masthead",
    "menu": r"nav|menu|crumb|topbar|toolbar|pagination|pager",
    "footer": r"footer|\bfoot\b|copyright|contentinfo|disclaimer|legal",
    "aside": r"\ba?side|widget|\brail\b|complementary",
    "related": r"related|recommend|popular|trending|teaser|shar(e|ing)|social|\btags\b",
    "advert": r"\bads?\b|advert|\bad(sense|slot|box|unit)|sponsor|promo",
    "notice": r"cookie|consent|gdpr|notice|alert|pop-?up|modal|dialog",
    "form": r"\bform\b|newsletter|subscri|sign-?up|login|search",
    "comments": r"comment|\brepl(y|ies)|discussion|disqus|respon(d|ses)\b|feedback|\bthread",
}


@lru_cache(maxsize=4096)
def _match_hints(tag: str, names: str) -> list[str]:
    words = re.sub(r"(?<=[a-z])(?=[A-Z])|[_\d]", " ", f"{tag} {names}").lower()
    return (
        []
        if tag in ("body", TEXT)
        else [
            kind
            for kind, pattern in _HINT_PATTERNS.items()
            if re.search(pattern, words)
        ]
    )


def _template_signature(node: Node) -> tuple[int, str, str]:
    """Return a key shared by siblings rendered from the same template."""
    return node.parent, node.tag, node.names


def _path_to(nodes: list[Node], index: int) -> set[int]:
    """Return the indices of the node and its ancestors."""
    path = set()
    while index >= 0:
        path.add(index)
        index = nodes[index].parent
    return path


def _assign_zones(nodes: list[Node], wrappers: set[int]) -> list[str]:
    """Assign each node a page zone from its own or its ancestors' hints. Wrappers never start an aside zone."""
    zones = ["open"]
    for index, node in enumerate(nodes[1:], start=1):
        hints = _match_hints(node.tag, node.names)
        parent_zone = zones[node.parent]
        aside_hints = set(hints) - (
            {"article", "header"} if "article" in (parent_zone, *hints) else {"article"}
        )
        is_aside = parent_zone == "aside" or (aside_hints and index not in wrappers)
        zones.append(
            "aside" if is_aside else "article" if "article" in hints else parent_zone
        )
    return zones


def _find_headline(nodes: list[Node]) -> int:
    """Return the index of the most likely article headline, or -1 if there is none."""
    wrappers = {
        index for index, node in enumerate(nodes) if 2 * node.chars > nodes[0].chars
    }
    zones = _assign_zones(nodes, wrappers)
    candidates = [
        (
            2 * node.link_chars > node.chars,
            node.tag,
            -index if node.tag == "h1" else index,
            index,
        )
        for index, node in enumerate(nodes)
        if node.tag in ("h1", "h2") and zones[index] != "aside"
    ]
    return min(candidates, default=(-1,))[-1]


def extract_node_features(nodes: list[Node]) -> list[list[str]]:
    """Return the active feature names for each node."""
    headline = _find_headline(nodes)
    headline_path = _path_to(nodes, headline)
    zones = _assign_zones(
        nodes,
        headline_path
        | {index for index, node in enumerate(nodes) if node.chars == nodes[0].chars},
    )

    # Prose is non-link text outside aside zones. The main container (the "hub" feature) is the node
    # with the most prose in its direct child paragraphs.
    prose_chars = [0] * len(nodes)
    container_scores = [0] * len(nodes)
    signature_counts = Counter(map(_template_signature, nodes))
    is_paragraph = [
        node.blocks == 1
        and (
            node.tag in (TEXT, "p")
            or (bool(node.names) and signature_counts[_template_signature(node)] > 1)
        )
        for node in nodes
    ]
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        if node.text and zones[index] != "aside":
            prose_chars[index] = node.chars - node.link_chars
        prose_chars[node.parent] += prose_chars[index]
        if node.blocks == 1 and not is_paragraph[node.parent]:
            container_scores[node.parent] += (
                prose_chars[index] if is_paragraph[index] else prose_chars[index] // 2
            )
    container = max(range(len(nodes)), key=container_scores.__getitem__)
    container_path = _path_to(nodes, container)
    has_article = "article" in zones
    features = []
    prose_offset = 0

    for index, node in enumerate(nodes):
        kind = (
            "text"
            if node.text
            else "box" if node.blocks > 1 else "line" if node.blocks else "void"
        )
        prose_bucket = min(4, 5 * prose_chars[index] // max(prose_chars[0], 1))
        container_relation = (
            "at"
            if index == container
            else (
                "above"
                if index in container_path
                else "in" if node.parent == container else "off"
            )
        )
        matches_container = bool(node.names) and _template_signature(
            node
        ) == _template_signature(nodes[container])
        headline_relation = (
            "at"
            if headline in (index, node.parent)
            else "above" if index in headline_path else index > headline
        )
        features.append(
            [
                f"tag {node.tag} {nodes[node.parent].tag if node.text else ''}",
                f"{kind} zone {zones[index]} {has_article}",
                f"{kind} share {prose_bucket}",
                f"{kind} length {int(math.log2(1 + node.chars / max(node.blocks, 1)))}",
                f"{kind} links {math.ceil(4 * node.link_chars / max(node.chars, 1))}",
                f"{kind} hub {container_relation} {node.tag in ('div', 'section', 'td')} {matches_container}",
                (
                    f"{kind} title {headline_relation} {node.parent in headline_path} {node.parent == nodes[headline].parent}"
                    if headline_path
                    else f"{kind} untitled"
                ),
                f"{kind} from {min(3, 4 * prose_offset // max(prose_chars[0], 1))} {prose_bucket > 1}",
                f"{kind} repeated {signature_counts[_template_signature(node)] > 1} {bool(node.names)}",
                f"{kind} controls {node.controls > 0} {prose_bucket > 1}",
                *[
                    f"hint {hint} {zones[index] == 'aside'}"
                    for hint in _match_hints(node.tag, node.names)
                ],
            ]
        )
        prose_offset += prose_chars[index] if node.text else 0
    return features
