"""Extract the main text of web pages with a conditional random field over the DOM tree.

Each node is labelled as content or boilerplate. The potential between a node and its parent scores their
four joint states from the node's features, so the model can learn that a paragraph shares its container's
label while an advert inside an article does not. Upward and downward sum-product passes compute each
node's exact probability of being content. Text blocks that are more likely content than not are kept.

Message passing is vectorized over a batch of pages, one tree level at a time. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.dom import Node, parse_page
from tillhouse.llm.node_features import extract_node_features
from tillhouse.llm.tasks import (
    Columns,
    lengths_to_offsets,
    map_batches,
    run_slices,
    text_batches,
)
from tillhouse.llm.training import bounded_sample, run_adam
from tillhouse.session import get_shuffle_partitions

_BATCH_BYTES = 1 << 20


class Forest:
    """A batch of concatenated DOM trees, each given as a list of parent indices with -1 for the root."""

    def __init__(self, trees: Sequence[Sequence[int]]):
        self.bounds = lengths_to_offsets([len(tree) for tree in trees])
        self.parent = np.concatenate(
            [
                np.add(tree, start)
                for tree, start in zip(trees, self.bounds, strict=False)
            ]
        )
        self.parent[self.bounds[:-1]] = -1
        depths = []
        for parent in self.parent.tolist():
            depths.append(0 if parent < 0 else depths[parent] + 1)
        # Sort nodes by depth so each level is a contiguous slice during message passing.
        self._by_depth = np.argsort(depths, kind="stable")
        self._place = np.argsort(self._by_depth)
        self._above = self._place[self.parent[self._by_depth]]
        self._levels = run_slices(np.take(depths, self._by_depth))[1:]

    def marginals(self, potentials: np.ndarray) -> np.ndarray:
        """Compute pairwise marginals indexed by ``[node, parent state, node state]`` from log potentials of the same shape.

        Roots are never content, and their entries are all zero.
        """
        potentials = np.ascontiguousarray(
            potentials.take(self._by_depth, axis=0).transpose(1, 2, 0)
        )
        upward_messages = np.zeros_like(potentials[0])
        conditionals = np.zeros_like(potentials)
        for level in reversed(self._levels):
            scores = potentials[:, :, level] + upward_messages[:, level]
            exp_scores = np.exp(
                scores - (max_score := scores.max(axis=1, keepdims=True))
            )
            conditionals[:, :, level] = exp_scores / (
                total := exp_scores.sum(axis=1, keepdims=True)
            )
            for state, (message,) in enumerate(max_score + np.log(total)):
                np.add.at(upward_messages[state], self._above[level], message)
        node_marginals = np.zeros_like(upward_messages)
        joint = np.zeros_like(potentials)
        node_marginals[0] = 1
        for level in self._levels:
            joint[:, :, level] = (
                node_marginals.take(self._above[level], axis=1)[:, None]
                * conditionals[:, :, level]
            )
            node_marginals[:, level] = joint[:, :, level].sum(axis=0)
        return joint.take(self._place, axis=2).transpose(2, 0, 1)


@dataclass(frozen=True)
class ContentModel:
    """A feature vocabulary and each feature's log-potential weights, indexed by ``[parent state, node state]``."""

    features: dict[str, int]
    weights: np.ndarray

    def encode(
        self, features: Sequence[Sequence[str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's row index and a multi-hot matrix of distinct feature sets, with one column per known feature."""
        feature_sets = {}
        row_indices = np.array(
            [
                feature_sets.setdefault(tuple(names), len(feature_sets))
                for names in features
            ]
        )
        matrix = np.zeros((len(feature_sets), len(self.features)), np.float32)
        for row, names in enumerate(feature_sets):
            matrix[
                row, [self.features[name] for name in names if name in self.features]
            ] = 1
        return row_indices, matrix

    def potentials(self, row_indices: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(matrix, self.weights, 1)
            .astype(float)
            .take(row_indices, axis=0)
        )


def _content_labels(nodes: list[Node], main_text: str) -> list[int]:
    """Label the ``main_text`` blocks and their ancestors as content, up to their lowest common ancestor element."""
    target_texts = {" ".join(line.split()) for line in main_text.splitlines()} - {""}
    match_counts = [int(node.text in target_texts) for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    wrappers = {
        0,
        *(
            node.parent
            for index, node in enumerate(nodes)
            if match_counts[index] == match_counts[0] and not node.text
        ),
    }
    return [
        int(count > 0 and index not in wrappers)
        for index, count in enumerate(match_counts)
    ]


def _featurize_labelled_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in text_batches(batches, "html", _BATCH_BYTES):
        pages = [parse_page(html) for html in batch["html"].to_pylist()]
        yield (
            batch["draw"],
            [[node.parent for node in nodes] for nodes in pages],
            [extract_node_features(nodes) for nodes in pages],
            [
                _content_labels(*labelled)
                for labelled in zip(pages, batch["main_text"].to_pylist(), strict=True)
            ],
        )


def train_content_model(
    labelled: DataFrame,
    max_pages: int = 1000,
    steps: int = 120,
    l2_penalty: float = 1.0,
) -> ContentModel:
    """Train by maximum likelihood on up to ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash.

    ``main_text`` has one line per article block; rows where it is null are skipped. Pages are parsed on
    the executors. ``l2_penalty`` sets the regularization strength. With no labelled pages, the model
    predicts no content.
    """
    valid_pages = labelled.select("html", "main_text").filter(
        F.col("main_text").isNotNull()
    )
    sample_df = bounded_sample(
        valid_pages, max_pages, *valid_pages.columns
    ).repartition(get_shuffle_partitions(labelled.sparkSession))
    schema = "draw long, parents array<int>, features array<array<string>>, labels array<int>"
    sample = (
        map_batches(sample_df, _featurize_labelled_pages, schema)
        .toArrow()
        .sort_by("draw")
        .to_pydict()
    )
    features = [names for page in sample["features"] for names in page]
    vocabulary = sorted({name for names in features for name in names})
    model = ContentModel(
        {name: index for index, name in enumerate(vocabulary)},
        np.zeros((len(vocabulary), 2, 2), np.float32),
    )
    if not vocabulary:
        return model

    forest = Forest(sample["parents"])
    labels = np.concatenate(sample["labels"])
    row_indices, matrix = model.encode(features)
    observed = np.zeros((len(labels), 2, 2))
    children = np.flatnonzero(forest.parent >= 0)
    observed[children, labels[forest.parent[children]], labels[children]] = 1

    def compute_gradients() -> list[np.ndarray]:
        residuals = (
            forest.marginals(model.potentials(row_indices, matrix)) - observed
        ).reshape(-1, 4)
        row_residuals = np.array(
            [
                np.bincount(row_indices, state_residuals)
                for state_residuals in residuals.T
            ],
            np.float32,
        )
        return [
            (row_residuals @ matrix).T.reshape(-1, 2, 2) + l2_penalty * model.weights
        ]

    run_adam([model.weights], compute_gradients, steps, rate=0.15)
    return model


def content_blocks(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``blocks`` in page order, each with its ``text`` and ``content`` probability."""

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_batches(batches, "html", _BATCH_BYTES):
            trees = [parse_page(html) for html in batch["html"].to_pylist()]
            forest = Forest([[node.parent for node in nodes] for nodes in trees])
            features = [
                names for nodes in trees for names in extract_node_features(nodes)
            ]
            joint = forest.marginals(model.potentials(*model.encode(features)))
            content_probs = np.split(
                joint[:, :, 1].sum(axis=1).round(12), forest.bounds[1:-1]
            )
            blocks = [
                [
                    (node.text, prob)
                    for node, prob in zip(nodes, probs.tolist(), strict=True)
                    if node.text
                ]
                for nodes, probs in zip(trees, content_probs, strict=True)
            ]
            yield batch["page_id"], batch["url"], blocks

    schema = (
        "page_id long, url string, blocks array<struct<text: string, content: double>>"
    )
    return map_batches(
        pages.select(F.col("page_id").cast("long"), "url", "html"), score_blocks, schema
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and its length in code points as ``n_chars``.

    Blocks with a content probability above ``min_probability`` are joined with single spaces. Character
    references are decoded and whitespace is collapsed. Scripts, styles, form controls and hidden elements
    are always excluded. HTML that is null, empty or has no content yields an empty string. Malformed
    markup is parsed on a best-effort basis, with no limit on length or depth.

    Rows are processed independently, including duplicates and rows with nulls. Other columns are
    ignored, and empty input produces empty output.
    """
    main_blocks = F.filter("blocks", lambda block: block["content"] > min_probability)
    texts = content_blocks(pages, model).select(
        "page_id", "url", F.array_join(main_blocks["text"], " ").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
