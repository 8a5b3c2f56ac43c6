"""Executor-side routines for the maximum-entropy model: tokenization, feature hashing and hierarchical softmax.

A word is predicted by walking a tree of classes with TREE_WIDTH choices at each level (Goodman, "Classes for fast
maximum entropy training", 2001). The first two levels select either one of the most frequent words or a group of words
with similar prefixes. Further levels, as many as the group needs, lead to the word's output.

Each context feature hashes to a row of TREE_WIDTH weights for the root, and the following rows hold its weights for
each class (Mikolov et al., "Strategies for training large scale neural network language models", 2011).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64
from tallyward.llm.texts import pad_texts, ascii_lower, split_words

TREE_WIDTH = 16
# A token is a word hash with the lowest bits replaced by the word's spelling group.
NUM_SPELLING_GROUPS = 128
END_TOKEN = GOLDEN_RATIO_64 >> 1
BATCH_TOKENS = 4096


class SoftmaxTree(NamedTuple):
    """Class tree for hierarchical softmax.

    Class c has TREE_WIDTH slots starting at c * TREE_WIDTH, each holding an output or a child class. ``parents`` holds
    the slot of each class except the root, class 0. ``biases`` give each slot a probability equal to its share of the
    class's probability mass, which is the best estimate without context.
    """

    parents: np.ndarray
    biases: np.ndarray


def tokenize(texts: pa.Array) -> RaggedArray:
    """Convert each text to ASCII-lowercased word tokens, followed by END_TOKEN."""
    data, bounds = pad_texts(texts)
    data = ascii_lower(data)
    words = split_words(data, bounds)
    second_bytes = np.where(words.ends - words.starts > 1, data[words.starts + 1], 0)
    spelling_groups = (
        mix64(data[words.starts].astype(np.uint64) << 8 | second_bytes)
        & NUM_SPELLING_GROUPS - 1
    )
    tokens = words.hashes & 2**64 - NUM_SPELLING_GROUPS | spelling_groups
    return np.insert(tokens, words.bounds[1:], END_TOKEN), words.bounds + np.arange(
        len(bounds)
    )


def log_probabilities(
    weights: np.ndarray, tree: SoftmaxTree, tokens: np.ndarray, outputs: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each token's output given the preceding tokens."""
    log_probs = np.zeros(len(tokens))
    for batch, rows, bias, targets in _iter_path_decisions(
        len(weights), tree, tokens, outputs
    ):
        scores = _exp_logits(weights, rows, bias)
        log_probs[batch] += np.log10(
            scores[np.arange(len(scores)), targets]
            / (scores @ np.ones(TREE_WIDTH, np.float32))
        )
    return log_probs


def update_weights(
    weights: np.ndarray,
    accumulator: np.ndarray,
    tree: SoftmaxTree,
    tokens: np.ndarray,
    outputs: np.ndarray,
    learning_rate: float,
) -> None:
    """Update the weights in place with mini-batch AdaGrad. ``accumulator`` sums each row's squared gradients."""
    ones = np.ones(TREE_WIDTH, np.float32)
    columns = np.arange(TREE_WIDTH)
    for _, rows, bias, targets in _iter_path_decisions(
        len(weights), tree, tokens, outputs
    ):
        gradients = _exp_logits(weights, rows, bias)
        gradients /= (gradients @ ones)[:, None]
        gradients[np.arange(len(gradients)), targets] -= 1
        squared_norms = np.square(gradients) @ ones
        for feature_rows in rows:
            np.add.at(accumulator, feature_rows, squared_norms)
            updates = (
                gradients
                * (-learning_rate / np.sqrt(accumulator[feature_rows]))[:, None]
            )
            np.add.at(
                weights.reshape(-1),
                (feature_rows[:, None] * TREE_WIDTH + columns).ravel(),
                updates.ravel(),
            )


def _iter_path_decisions(
    table_rows: int, tree: SoftmaxTree, tokens: np.ndarray, outputs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (token indices, feature rows, biases, targets) for each batch and tree level, from leaf to root."""
    prev1 = np.roll(tokens, 1)
    prev2 = np.where(prev1 == END_TOKEN, prev1, np.roll(tokens, 2))
    contexts = np.stack(
        [
            prev1,
            prev1 * GOLDEN_RATIO_64 + prev2,
            ~prev2,
            (prev1 & NUM_SPELLING_GROUPS - 1) + 1,
        ]
    )
    rows = ((contexts * GOLDEN_RATIO_64 >> 32) * table_rows >> 32).view(np.int64)

    for start in range(0, len(tokens), BATCH_TOKENS):
        batch = np.arange(start, min(start + BATCH_TOKENS, len(tokens)))
        slots = outputs[batch]
        while len(batch):
            classes, targets = np.divmod(slots, TREE_WIDTH)
            class_rows = (rows.take(batch, axis=1) + classes) & table_rows - 1
            yield batch, class_rows, tree.biases.take(classes, axis=0), targets
            non_root = np.flatnonzero(classes)
            batch = batch[non_root]
            slots = tree.parents[classes[non_root]]


def _exp_logits(weights: np.ndarray, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits = weights.take(rows, axis=0).sum(axis=0) + bias
    return np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
