"""Training and scoring for a maximum-entropy language model with feature hashing.

The features are the previous word, the previous two words, the second-to-last word alone, and the previous word's
prefix. Each task runs gradient descent on its partition and the resulting weights are averaged (McDonald, Hall and
Mann, "Distributed training strategies for the structured perceptron", 2010). The weight matrix scales with the corpus,
up to what fits in task memory. The vocabulary stays in a DataFrame: common words are broadcast and each have their own
output, while rare words are looked up with a join.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    explode,
    log10,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)

from tallyward.llm.arrays import (
    SortedHashIndex,
    from_binary_array,
    segment_sums,
    partial_counts,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from tallyward.llm.softmax import (
    NUM_SPELLING_GROUPS,
    TREE_WIDTH,
    SoftmaxTree,
    update_weights,
    log_probabilities,
    tokenize,
)
from tallyward.llm.texts import chunks, text_bytes, iter_text_chunks
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint

# Number of blocks the weights are split into for averaging.
BLOCKS = 256
# Each task holds and shuffles all weights (68 bytes per row), so it gets several tokens per row to amortize the cost.
MIN_HASH_BITS, MAX_HASH_BITS = 16, 20
TASK_TOKENS_PER_ROW = 8


class MaxentModel(NamedTuple):
    """A trained model. ``vocabulary`` holds each training ``token`` and ``count``; ``lexicon`` holds Lexicon's arguments."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    weights: np.ndarray


class Lexicon:
    """Counts and outputs of the common tokens, a fallback output per spelling group, and the softmax tree.

    A token's mass is its count plus 1, and it gets a proportional share of its output's probability. Each spelling
    group reserves a mass of 1 for out-of-vocabulary words.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        outputs: np.ndarray,
        fallback_outputs: np.ndarray,
        masses: np.ndarray,
        tree: SoftmaxTree,
    ):
        self._tokens = SortedHashIndex(tokens)
        self._spelled = fallback_outputs
        self.masses = masses
        self.tree = tree
        self._counts = np.append(counts, 0)
        self._outputs = np.append(outputs, 0)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's output and count. The count is 0 unless the token is common."""
        indices = self._tokens.find(tokens)
        fallback_outputs = self._spelled[
            (tokens & NUM_SPELLING_GROUPS - 1).view(np.int64)
        ]
        return (
            np.where(
                indices == self._tokens.missing,
                fallback_outputs,
                self._outputs[indices],
            ),
            self._counts[indices],
        )


def train_maxent_model(
    docs: DataFrame,
    hash_bits: int | None = None,
    num_steps: int = 2,
    learning_rate: float = 0.25,
    common_limit: int = 2**21,
) -> MaxentModel:
    """Train the model for one epoch. Null texts are treated as empty, and rows are not deduplicated.

    The weight matrix has 2 ** ``hash_bits`` rows; by default ``choose_hash_bits`` sizes it from the token count. Weights
    are averaged after each of ``num_steps`` disjoint subsets of the texts, and depend slightly on the partitioning.
    A token is common if its relative frequency exceeds 1 / ``common_limit``, so fewer than that limit are broadcast.
    """
    texts = docs.select(text_bytes().alias("text"))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_counts(tokenize(chunk)[0] for chunk in iter_text_chunks(batches))

    counts = texts.mapInArrow(count_tokens, "value long, count long")
    vocabulary = checkpoint(
        counts.groupBy(col("value").alias("token")).agg(F.sum("count").alias("count"))
    )
    group_stats = np.zeros((NUM_SPELLING_GROUPS, 2), np.int64)
    for group, *stats in (
        vocabulary.groupBy(pmod("token", NUM_SPELLING_GROUPS))
        .agg(F.sum("count"), count("*"))
        .collect()
    ):
        group_stats[group] = stats
    train_tokens, distinct_tokens = group_stats.sum(axis=0).tolist()
    common_tokens = vocabulary.filter(
        col("count") > train_tokens // common_limit
    ).toArrow()
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        _assign_outputs(common_tokens, group_stats.sum(axis=1) + 1)
    )

    # The last column is the AdaGrad accumulator.
    state = np.zeros(
        (2 ** (hash_bits or choose_hash_bits(train_tokens)), TREE_WIDTH + 1), np.float32
    )
    state[:, TREE_WIDTH] = 4
    num_partitions = train_tokens // (num_steps * len(state) * TASK_TOKENS_PER_ROW) + 1
    for step in range(num_steps):
        state = _run_training_step(
            texts.filter(crc32("text") % num_steps == step).coalesce(num_partitions),
            state,
            lexicon_bc,
            learning_rate,
        )
    return MaxentModel(
        vocabulary,
        train_tokens,
        distinct_tokens,
        lexicon_bc,
        state[:, :TREE_WIDTH].copy(),
    )


def choose_hash_bits(train_tokens: int) -> int:
    """Return enough hash bits for one weight row per token, capped to fit a task with 1 GB of memory."""
    return min(max(train_tokens.bit_length(), MIN_HASH_BITS), MAX_HASH_BITS)


def score_texts(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities for each row.

    ``score`` comes from the model and ``base_score`` from a unigram baseline with add-one smoothing. Texts are split on
    ASCII whitespace (space and 0x09 to 0x0D), A to Z are lowercased, and an end token is appended.

    A null or empty text has only the end token. Each row is scored independently, including duplicates and rows with a
    null id. A model trained on an empty corpus treats every token as unknown. Empty input produces empty output, and
    other columns are ignored.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    lexicon_bc = model.lexicon

    def score(texts: pa.Array) -> pa.Array:
        lexicon = Lexicon(*lexicon_bc.value)
        return pa.concat_arrays(
            [_score_batch(chunk, lexicon, weights_bc.value) for chunk in chunks(texts)]
        )

    score_schema = "n_tokens long, n_common long, common_mass double, per_mass double, rare array<long>"
    scored_docs = checkpoint(
        docs.select(
            "doc_id", arrow_udf(score, score_schema)(text_bytes()).alias("found")
        ).select("doc_id", "found.*", monotonically_increasing_id().alias("row"))
    )
    rare_token_stats = (
        join_parent(
            scored_docs.select("row", explode("rare").alias("token")),
            model.vocabulary,
            ["token"],
            "inner",
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_mass"),
        )
    )
    log_mass = col("common_mass") + zeroifnull("rare_mass")
    return scored_docs.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        (
            log_mass
            - col("n_tokens")
            * math.log10(model.train_tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_mass + col("per_mass")).alias("score"),
    )


def _assign_outputs(
    common_tokens: pa.Table, spelling_masses: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the softmax tree, assign tokens to its outputs, and return the Lexicon constructor arguments.

    The second tree level is sorted by descending mass, so the slots in a class have similar probabilities.
    """
    tokens = common_tokens["token"].to_numpy().astype(np.uint64)
    counts = common_tokens["count"].to_numpy()
    token_order = np.argsort(tokens)
    tokens = tokens[token_order]
    counts = counts[token_order]
    buckets = (tokens % NUM_SPELLING_GROUPS).astype(np.int64)
    top_indices = np.argsort(-counts, kind="stable")[
        : TREE_WIDTH**2 - NUM_SPELLING_GROUPS
    ]

    masses = np.zeros(TREE_WIDTH**2)
    masses[:NUM_SPELLING_GROUPS] = spelling_masses - np.bincount(
        buckets[top_indices], counts[top_indices] + 1, NUM_SPELLING_GROUPS
    )
    buckets[top_indices] = NUM_SPELLING_GROUPS + np.arange(len(top_indices))
    masses[buckets[top_indices]] = counts[top_indices] + 1
    mass_order = np.argsort(-masses, kind="stable")
    slots = TREE_WIDTH + np.argsort(mass_order)

    # The leaves are the common tokens, followed by one fallback leaf per spelling group.
    fallback_masses = (masses - np.bincount(buckets, counts + 1, TREE_WIDTH**2))[
        :NUM_SPELLING_GROUPS
    ]
    leaf_buckets = np.append(buckets, np.arange(NUM_SPELLING_GROUPS))
    leaf_masses = np.append(counts + 1, fallback_masses)
    outputs = slots[leaf_buckets]
    parents = [0, *range(TREE_WIDTH)]
    slot_masses = [
        *masses[mass_order].reshape(TREE_WIDTH, TREE_WIDTH).sum(axis=1),
        *masses[mass_order],
    ]
    for group in range(NUM_SPELLING_GROUPS):
        leaves = np.flatnonzero(leaf_buckets == group)
        outputs[leaves] = _build_huffman_subtree(
            slots[group], leaf_masses[leaves].tolist(), parents, slot_masses
        )

    masses = np.array(slot_masses)
    masses_by_class = np.maximum(masses, 1e-9).reshape(-1, TREE_WIDTH)
    tree = SoftmaxTree(
        np.array(parents),
        np.log(masses_by_class / masses_by_class.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )
    return tokens, counts, outputs[: len(tokens)], outputs[len(tokens) :], masses, tree


def _build_huffman_subtree(
    root_slot: int,
    leaf_masses: list[float],
    parents: list[int],
    slot_masses: list[float],
) -> list[int]:
    """Build a Huffman tree under ``root_slot`` and return the slots of its leaves.

    The new classes are appended to ``parents`` and ``slot_masses`` in place.
    """
    heap = sorted((mass, node) for node, mass in enumerate(leaf_masses))
    slots = [root_slot] * len(heap)
    while len(heap) > 1:
        # Only the first class, which holds the lowest-mass leaves, may have empty slots.
        children = [
            heapq.heappop(heap) for _ in range((len(heap) - 2) % (TREE_WIDTH - 1) + 2)
        ]
        for mass, node in children:
            slots[node] = len(slot_masses)
            slot_masses.append(mass)
        slot_masses.extend([0] * (TREE_WIDTH - len(children)))
        heapq.heappush(heap, (sum(slot_masses[-TREE_WIDTH:]), len(slots)))
        slots.append(root_slot)
    parents.extend(slots[len(leaf_masses) :])
    return slots[: len(leaf_masses)]


def _run_training_step(
    texts: DataFrame, state: np.ndarray, lexicon_bc: Broadcast, learning_rate: float
) -> np.ndarray:
    """Train on each partition starting from ``state``, and return the average state weighted by token count."""
    state_bc = texts.sparkSession.sparkContext.broadcast(state)
    block_size = state.size // BLOCKS

    def serialize_block(
        block: int, num_tokens: int, values: np.ndarray
    ) -> pa.RecordBatch:
        blob = to_binary_array(values.astype(np.float32).ravel(), [0, block_size])
        return pa.record_batch(
            {"block": [block], "tokens": [num_tokens], "state": blob}
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*lexicon_bc.value)
        weights = state_bc.value[:, :TREE_WIDTH].copy()
        grad_accumulator = state_bc.value[:, TREE_WIDTH].copy()
        num_tokens = 0
        for chunk in iter_text_chunks(batches):
            tokens, _ = tokenize(chunk)
            update_weights(
                weights,
                grad_accumulator,
                lexicon.tree,
                tokens,
                lexicon.look_up(tokens)[0],
                learning_rate,
            )
            num_tokens += len(tokens)
        if num_tokens:
            for block, columns in enumerate(
                zip(np.split(weights, BLOCKS), np.split(grad_accumulator, BLOCKS))
            ):
                yield serialize_block(block, num_tokens, np.column_stack(columns))

    def average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sums = np.zeros((BLOCKS, block_size))
        token_counts = np.zeros(BLOCKS, np.int64)
        for batch in batches:
            states = from_binary_array(batch["state"], np.float32)[0].reshape(
                -1, block_size
            )
            for block, num_tokens, values in zip(
                batch["block"].to_numpy(), batch["tokens"].to_numpy(), states
            ):
                weighted_sums[block] += num_tokens * values
                token_counts[block] += num_tokens
        for block in np.flatnonzero(token_counts):
            yield serialize_block(
                block, token_counts[block], weighted_sums[block] / token_counts[block]
            )

    schema = "block long, tokens long, state binary"
    averaged_blocks = (
        texts.mapInArrow(train_partition, schema)
        .repartition("block")
        .mapInArrow(average_blocks, schema)
        .toArrow()
    )
    state_bc.destroy()
    if len(averaged_blocks) == 0:
        return state
    return from_binary_array(
        averaged_blocks.sort_by("block")["state"].combine_chunks(), np.float32
    )[0].reshape(state.shape)


def _score_batch(texts: pa.Array, lexicon: Lexicon, weights: np.ndarray) -> pa.Array:
    """Compute the partial scores of each text.

    A token's probability is its mass times its output's probability per unit mass. Rare token masses are joined later.
    """
    tokens, bounds = tokenize(texts)
    outputs, counts = lexicon.look_up(tokens)
    log_prob_per_mass = log_probabilities(
        weights, lexicon.tree, tokens, outputs
    ) - np.log10(lexicon.masses[outputs])
    rare_indices = np.flatnonzero(counts == 0)
    return to_struct_array(
        n_tokens=np.diff(bounds),
        n_common=segment_sums(counts > 0, bounds),
        common_mass=segment_sums(np.log10(counts + 1), bounds),
        per_mass=segment_sums(log_prob_per_mass, bounds),
        rare=to_list_array(
            tokens[rare_indices].view(np.int64), np.searchsorted(rare_indices, bounds)
        ),
    )
