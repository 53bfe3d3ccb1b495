"""Node features for the content model, based on structure and position rather than wording."""

from enum import IntEnum

from tallyhouse.llm.page_tree import Hint, NodeKind, Node

# Number of features per node. Each is an integer below ``FEATURE_VALUES``.
FEATURES = 10
FEATURE_VALUES = 128


class Zone(IntEnum):
    """Page region inferred from the hints of a node and its ancestors."""

    PLAIN, CONTENT, FURNITURE, TITLE_BLOCK = range(4)


class _NodePosition(IntEnum):
    """Position of a node relative to the main content container."""

    ELSEWHERE, AROUND, BESIDE, SAME_ARTICLE, WITHIN = range(5)


def _count_non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def assign_zones(nodes: list[Node]) -> list[Zone]:
    """Return each node's zone. A form or named wrapper around most of a page is not boilerplate."""
    zones = [Zone.PLAIN]
    for node in nodes[1:]:
        zone = zones[node.parent]
        if node.hint == Hint.FURNITURE:
            wraps_page = node.has_landmark and 2 * _count_non_link_chars(
                node
            ) > _count_non_link_chars(nodes[0])
            if node.has_landmark and zone == Zone.CONTENT and node.tag != "article":
                zone = (
                    Zone.TITLE_BLOCK if node.tag == "header" or not wraps_page else zone
                )
            elif not (wraps_page and node.tag in ("form", "div", "section", "article")):
                zone = Zone.FURNITURE
        elif node.hint == Hint.CONTENT and zone == Zone.PLAIN:
            zone = Zone.CONTENT
        zones.append(zone)
    return zones


def _classify_positions(
    nodes: list[Node], zones: list[Zone]
) -> tuple[list[_NodePosition], int]:
    """Return each node's relative position and the index of the main content container.

    The main container has the most non-link text, preferring containers in a content zone.
    """
    containers, char_counts = [0], [0] * len(nodes)
    for idx, node in enumerate(nodes[1:], 1):
        containers.append(
            idx if node.kind >= NodeKind.ARTICLE else containers[node.parent]
        )
        if node.kind == NodeKind.TEXT and zones[idx] <= Zone.CONTENT:
            char_counts[containers[idx]] += _count_non_link_chars(node)
    main_idx = max(
        range(len(nodes)),
        key=lambda i: (char_counts[i] > 0 and zones[i] == Zone.CONTENT, char_counts[i]),
    )

    ancestors = [main_idx]
    while ancestors[-1]:
        ancestors.append(nodes[ancestors[-1]].parent)
    article_idx = next(
        (idx for idx in ancestors if nodes[idx].kind == NodeKind.ARTICLE), main_idx
    )
    child_positions = {nodes[main_idx].parent: _NodePosition.BESIDE}
    child_positions |= {
        idx: _NodePosition.SAME_ARTICLE for idx in ancestors if idx >= article_idx
    }
    positions = dict.fromkeys(ancestors, _NodePosition.AROUND) | {
        main_idx: _NodePosition.WITHIN
    }
    for idx, node in enumerate(nodes):
        if idx not in positions:
            parent_position = positions[node.parent]
            parent_wraps_main = parent_position == _NodePosition.AROUND
            positions[idx] = (
                child_positions.get(node.parent, _NodePosition.ELSEWHERE)
                if parent_wraps_main
                else parent_position
            )
    return [positions[idx] for idx in range(len(nodes))], main_idx


def compute_node_features(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return each node's features. The first also selects the parent-child pairwise potential."""
    zones = assign_zones(nodes)
    positions, main_idx = _classify_positions(nodes, zones)
    main_in_content_zone = zones[main_idx] == Zone.CONTENT
    total_non_link_chars = max(_count_non_link_chars(nodes[0]), 1)
    features = []
    for idx, node in enumerate(nodes):
        parent = nodes[max(node.parent, 0)]
        role = parent.kind if node.kind == NodeKind.TEXT else node.kind
        is_text = node.kind == NodeKind.TEXT
        zone_context = zones[idx] * 2 + main_in_content_zone
        link_density_bin = -(-4 * node.link_chars // max(node.chars, 1))
        features.append(
            (
                node.kind * 8
                + zones[idx] * 2
                + (zones[idx] != zones[max(node.parent, 0)]),
                zone_context * 2 + is_text,
                zone_context * 8 + positions[idx],
                zone_context * 8 + role,
                positions[idx] * 16 + role * 2 + (idx < main_idx),
                node.kind * 8 + parent.kind,
                zone_context * 8 + link_density_bin,
                positions[idx] * 8 + link_density_bin,
                is_text * 16 + min(node.chars.bit_length(), 11),
                zone_context * 8
                + 4 * _count_non_link_chars(node) // total_non_link_chars,
            )
        )
    return features
