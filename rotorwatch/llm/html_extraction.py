"""Extract the main text of web pages with a conditional random field (CRF) over each page's DOM tree.

Each node has a binary label: content or boilerplate. Unary potentials come from the node's features, and learned
pairwise potentials link it to its parent. An upward and a downward pass of sum-product message passing give the
exact marginals, which are also used to compute the gradient during training.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat, octet_length

from rotorwatch.llm.arrays import slices
from rotorwatch.llm.html_tree import KINDS, TEXT, ParsedPages, parse_pages, summed_up
from rotorwatch.llm.rows import bounded_sample, sanitise_text
from rotorwatch.sources.folders import get_latest_version, publish_version
from rotorwatch.sources.tables import create_small_dataframe

# Bytes of HTML that a task parses at a time.
SLICE_BYTES = 2 << 20

# Limits on the number of labelled training pages and on the size of each page.
MAX_TRAINING_PAGES = 500
MAX_TRAINING_PAGE_BYTES = 256 << 10


@dataclass(frozen=True, eq=False)
class TreeModel:
    """CRF log-potentials: feature ``weights`` for content nodes, and ``edges`` indexed by (kind, parent label, label)."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, pages: ParsedPages) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability and the joint distribution of its parent's label and its own."""
        subtree_scores = np.zeros((len(pages.parent), 2))
        subtree_scores[:, 1] = pages.features @ self.weights
        conditional_probs = np.zeros((len(subtree_scores), 2, 2))
        for nodes in reversed(pages.levels):
            scores = self.edges[pages.kind[nodes]] + subtree_scores[nodes, None, :]
            message = np.logaddexp(scores[:, :, 0], scores[:, :, 1])
            conditional_probs[nodes] = np.exp(scores - message[:, :, None])
            np.add.at(
                subtree_scores[:, 1], pages.parent[nodes], message[:, 1] - message[:, 0]
            )

        content_probs = np.exp(-np.logaddexp(0, -subtree_scores[:, 1]))
        joint_probs = np.zeros_like(conditional_probs)
        for nodes in pages.levels:
            parent_probs = content_probs[pages.parent[nodes]]
            joint_probs[nodes] = (
                np.column_stack([1 - parent_probs, parent_probs])[:, :, None]
                * conditional_probs[nodes]
            )
            content_probs[nodes] = joint_probs[nodes, 0, 1] + joint_probs[nodes, 1, 1]
        return content_probs, joint_probs

    def main_texts(self, markup: list[str], min_probability: float = 0.5) -> list[str]:
        """Return each page's predicted content blocks, joined by spaces. Requires at least one page."""
        pages = parse_pages(markup)
        content_probs, _ = self.marginals(pages)
        blocks = [[] for _ in markup]
        for node in np.flatnonzero(
            (pages.kind == TEXT) & (content_probs >= min_probability)
        ).tolist():
            blocks[pages.page[node]].append(pages.texts[node])
        return [" ".join(texts) for texts in blocks]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model as the folder's next version."""
        row = self.weights.tolist(), self.edges.ravel().tolist()
        model_df = create_small_dataframe(
            spark, [row], "weights ARRAY<DOUBLE>, edges ARRAY<DOUBLE>"
        )
        publish_version(spark, folder, model_df.write.parquet)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model version from the folder."""
        weights, edges = spark.read.parquet(get_latest_version(spark, folder)).first()
        return cls(np.array(weights), np.reshape(edges, (len(KINDS), 2, 2)))


def _node_labels(pages: ParsedPages, main_texts: list[str]) -> np.ndarray:
    """Return 1 for text blocks that match their page's main text in order and for their ancestors, otherwise 0."""
    targets = [" ".join(text.split()) + " " for text in main_texts]
    match_offsets = [0] * len(targets)
    is_content = np.zeros(len(pages.texts), bool)
    for node in np.flatnonzero(pages.kind == TEXT).tolist():
        page = pages.page[node]
        block = pages.texts[node] + " "
        if targets[page].startswith(block, match_offsets[page]):
            is_content[node] = True
            match_offsets[page] += len(block)
    return (summed_up(is_content, pages.parent, pages.levels) > 0).astype(np.intp)


def train_tree_model(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    steps: int = 200,
    l2_penalty: float = 0.3,
) -> TreeModel:
    """Fit the CRF by L2-regularised maximum likelihood on at most ``max_pages`` rows of ``html`` and ``main_text``."""
    clean_df = labelled_df.select(
        sanitise_text("html").alias("html"),
        sanitise_text("main_text").alias("main_text"),
    )
    eligible_df = clean_df.filter(
        octet_length(concat("html", "main_text")) <= MAX_TRAINING_PAGE_BYTES
    )
    sample = bounded_sample(eligible_df, max_pages, "html").collect()
    if not sample:
        raise ValueError("there are no labelled pages to learn from")
    pages = parse_pages(row.html for row in sample)
    labels = _node_labels(pages, [row.main_text for row in sample])
    children = np.flatnonzero(pages.parent >= 0)
    observed_pairs = np.zeros((len(labels), 2, 2))
    observed_pairs[children, labels[pages.parent[children]], labels[children]] = 1
    features = pages.features.astype(np.float64)
    kind_one_hot = np.eye(len(KINDS))[pages.kind]

    def build_model(params: np.ndarray) -> TreeModel:
        return TreeModel(
            params[: features.shape[1]],
            params[features.shape[1] :].reshape(len(KINDS), 2, 2),
        )

    # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
    params, grad_avg, grad_sq_avg = np.zeros((3, features.shape[1] + 4 * len(KINDS)))
    for step in range(1, steps + 1):
        content_probs, joint_probs = build_model(params).marginals(pages)
        edge_gradient = kind_one_hot.T @ (observed_pairs - joint_probs).reshape(-1, 4)
        gradient = (
            np.append((labels - content_probs) @ features, edge_gradient)
            - l2_penalty * params
        )
        grad_avg = 0.9 * grad_avg + 0.1 * gradient
        grad_sq_avg = 0.9 * grad_sq_avg + 0.1 * gradient**2
        params = params + 0.3 * (1 - step / steps) * grad_avg / (
            np.sqrt(grad_sq_avg * (1 - 0.9**step)) + 1e-8
        )
    return build_model(params)


def extract_main_text(
    pages_df: DataFrame,
    model: TreeModel,
    html_col: str = "html",
    min_probability: float = 0.5,
) -> DataFrame:
    """Add a ``text`` column of blocks with content probability >= ``min_probability``, space-joined in page order.

    Character references are decoded, and whitespace within a block is collapsed. Pages are parsed in full, even
    if long, deeply nested or malformed; a null page, or one without content, yields an empty string. Rows are
    processed independently, without deduplication. An existing ``text`` column is overwritten and other columns
    are preserved. Empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def main_text_udf(markup: pa.Array) -> pa.Array:
        chunks = (
            model.main_texts(markup[span].to_pylist(), min_probability)
            for span in slices(markup, SLICE_BYTES)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in chunks])

    return pages_df.withColumn("text", main_text_udf(sanitise_text(html_col)))
