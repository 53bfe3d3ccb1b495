"""Main text extraction from web pages, using a graphical model over each page's DOM tree.

Each node is classified as article content or boilerplate. Pairwise potentials tie a node to its
parent, so a short line is kept among article paragraphs while a long one is dropped among comments.
"""

from collections.abc import Collection, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Batches,
    rows_to_batch,
    chunk_bounds,
    map_batches,
    map_texts,
    sanitize_text,
)
from tallyhouse.llm.page_features import (
    FEATURE_VALUES,
    FEATURES,
    Zone,
    compute_node_features,
    assign_zones,
)
from tallyhouse.llm.page_tree import Hint, NodeKind, Node, parse_page
from tallyhouse.llm.tree_model import TreeModel, Trees
from tallyhouse.sources.scratch import checkpoint

# Drop the markup hints that identify the main content from one in this many training pages.
_HINT_DROPOUT_INTERVAL = 4
_HTML_BYTES_PER_STEP = 1 << 20

_EXAMPLE_SCHEMA = pa.schema({"draw": pa.int64(), "nodes": pa.binary()})


def _build_node_table(nodes: list[Node]) -> np.ndarray:
    """Build one row per node with the offset to its parent, its depth and its features."""
    positions = [(i - max(node.parent, 0), node.depth) for i, node in enumerate(nodes)]
    return np.array(
        [
            pos + features
            for pos, features in zip(positions, compute_node_features(nodes))
        ],
        np.int32,
    )


def _table_to_trees(table: np.ndarray) -> Trees:
    features = np.asfortranarray(table[:, 2 : 2 + FEATURES], np.intp)
    return Trees(np.arange(len(table)) - table[:, 0], table[:, 1], features)


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` pages by ``html`` hash, prefiltering to keep the shuffle small."""
    hash_bucket = F.pmod(F.xxhash64("html"), max(pages.count(), 1))
    return (
        pages.filter(hash_bucket < 2 * max_pages)
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )


def _extract_article_blocks(pages: pa.Array) -> pa.Array:
    blocks = []
    for html in pages.to_pylist():
        nodes = parse_page(html)
        in_article = [False]
        for node, zone in zip(nodes[1:], assign_zones(nodes)[1:]):
            in_article.append(
                zone != Zone.FURNITURE
                and (in_article[node.parent] or node.tag == "article")
            )
        blocks.append(
            [node.text for node, keep in zip(nodes, in_article) if keep and node.text]
        )
    return pa.array(blocks, pa.list_(pa.string()))


def label_by_markup(
    pages: DataFrame, html_col: str = "html", max_pages: int = 500
) -> DataFrame:
    """Build weakly labelled training data from sampled pages that have an ``article`` element.

    Returns ``html`` and ``content``, the article's text blocks with boilerplate removed.
    """
    sample = checkpoint(
        _sample_pages(pages.select(F.col(html_col).alias("html")), max_pages)
    )
    content = map_texts(sample, "html", _extract_article_blocks, "array<string>")
    return sample.withColumn("content", content).filter(F.size("content") > 0)


def _label_nodes(nodes: list[Node], content: Collection[str]) -> list[bool]:
    """Label article blocks and their ancestors as positive, up to the lowest common container."""
    subtree_counts = [
        int(node.kind == NodeKind.TEXT and node.text in content) for node in nodes
    ]
    for i in range(len(nodes) - 1, 0, -1):
        subtree_counts[nodes[i].parent] += subtree_counts[i]
    containers = (i for i, node in enumerate(nodes) if node.kind >= NodeKind.ARTICLE)
    content_root = max(i for i in containers if subtree_counts[i] == subtree_counts[0])
    return [count > 0 and i >= content_root for i, count in enumerate(subtree_counts)]


def _make_examples(batches: Batches) -> Batches:
    for batch in batches:
        for page in batch.to_pylist():
            nodes = parse_page(page["html"])
            if page["draw"] % _HINT_DROPOUT_INTERVAL == 0:
                for node in nodes:
                    node.hint = Hint.NONE if node.hint == Hint.CONTENT else node.hint
                    node.kind = (
                        NodeKind.CONTAINER
                        if node.kind == NodeKind.ARTICLE
                        else node.kind
                    )
            table = np.column_stack(
                [_build_node_table(nodes), _label_nodes(nodes, set(page["content"]))]
            )
            yield rows_to_batch([(page["draw"], table.tobytes())], _EXAMPLE_SCHEMA)


def train_extractor(
    labelled_df: DataFrame,
    html_col: str = "html",
    content_col: str = "content",
    max_pages: int = 1_000,
) -> TreeModel:
    """Fit the model on pages labelled with their article text blocks.

    Rows with a null ``content_col`` are skipped. A model trained on no pages extracts nothing.

    Args:
        max_pages: Maximum number of training pages, sampled by hash. Only their node tables are
            collected to the driver.
    """
    pages = labelled_df.filter(F.col(content_col).isNotNull()).select(
        sanitize_text(html_col).alias("html"), F.col(content_col).alias("content")
    )
    sample = _sample_pages(pages, max_pages).withColumn("draw", F.xxhash64("html"))
    examples = sorted(map_batches(sample, _make_examples, _EXAMPLE_SCHEMA).collect())
    table = np.frombuffer(b"".join(nodes for _, nodes in examples), np.int32)
    table = table.reshape(-1, FEATURES + 3)
    return TreeModel.fit(_table_to_trees(table), table[:, -1], FEATURE_VALUES)


def _predict_main_texts(model: TreeModel, pages: Sequence[str]) -> list[str]:
    trees = [parse_page(html) for html in pages]
    probs, _ = model.marginals(
        _table_to_trees(np.concatenate([_build_node_table(nodes) for nodes in trees]))
    )
    is_content = (probs > 0.5).tolist()
    return [
        " ".join(
            node.text
            for node, keep in zip(nodes, is_content[start:stop])
            if keep and node.text
        )
        for nodes, (start, stop) in zip(
            trees, pairwise(accumulate(map(len, trees), initial=0))
        )
    ]


def _extract_text_batch(model: TreeModel, pages: pa.Array) -> pa.Array:
    chunks = (
        pages[start:stop] for start, stop in chunk_bounds(pages, _HTML_BYTES_PER_STEP)
    )
    texts = [
        text
        for chunk in chunks
        for text in _predict_main_texts(model, chunk.to_pylist())
    ]
    return pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame, model: TreeModel, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all blocks of a page whose article probability exceeds 0.5.

    Character references are decoded, whitespace is collapsed, and blocks are joined with single
    spaces in page order. Null, empty or textless pages produce an empty string, and malformed HTML
    is parsed on a best-effort basis. Rows, including duplicates, are processed independently
    without a shuffle. An existing ``text`` column is overwritten; other columns are preserved.
    """
    return pages.withColumn(
        "text",
        map_texts(pages, html_col, partial(_extract_text_batch, model), "string"),
    )
