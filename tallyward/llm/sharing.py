"""Distributed counting of the hashes in each text that occur more than once in the corpus.

A corpus has about as many shingles as words, too many for one row each, so hashes are shuffled in packed messages
("parcels") at six bytes per hash. Each batch of texts sends its distinct hashes to the shards that own them. Each shard
sums the counts and responds with the few hashes that repeat, and the batch maps the responses back to its texts. Even
a very frequent hash costs its shard only one entry per batch.

The numbers of batches and shards both grow with the corpus, which would leave parcels nearly empty, so the shard count
is capped. A shard that is then too large for one task is split into parts and counted through intermediate aggregation
tasks ("relays"). Each relay merges the parcels from a subset of batches, sends one parcel to each part, and routes the
responses back.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, monotonically_increasing_id

from tallyward.llm.arrays import (
    RaggedArray,
    counts_to_bounds,
    from_binary_array,
    segment_sums,
    parent_indices,
    ranges,
    run_bounds,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from tallyward.llm.texts import chunk_slices, chunks
from tallyward.session import checkpoint

# Layout of a 64-bit entry: the shard and part ids, 32 more hash bits, and the text's index within its batch.
TASK_BITS, TEXT_BITS = 20, 12
SHARD_BITS = 12
BATCH_BYTES = TASK_BYTES = 2**23
# A batch id is the monotonically increasing id of its first text, whose upper bits hold the partition id.
BATCH_PARTITION_EXPR = "int(shiftright(batch, 33))"


class Routing(NamedTuple):
    """The number of token bits that identify the shard and the part within that shard."""

    shard_bits: int
    part_bits: int

    @property
    def tasks(self) -> int:
        return 2 ** (self.shard_bits + self.part_bits)

    @property
    def sent_bits(self) -> int:
        """The number of token bits stored in a parcel. The remaining bits are implied by its shard id."""
        return 32 + self.part_bits

    @property
    def sent_type(self) -> type:
        return np.uint64 if self.part_bits else np.uint32


def find_shared_hashes(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], RaggedArray],
    sketch_fn: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """For each (``key``, ``text``) row, find the hashes from ``hash_fn`` that occur more than once in the corpus.

    Returns ``key``, ``size`` (number of hashes), ``fingerprint`` (their sum), and the ``tokens`` and ``counts`` arrays
    of the shared hashes, in ascending order of count and token. A token is the low 32 to 52 bits of a hash, with more
    bits for a larger corpus. Truncation can cause a few false positives, but no false negatives.

    If ``sketch_fn`` is given, it is applied to each row's ``tokens`` and its binary output is returned as ``sketch``.
    A separate UDF would start a second Python worker on every core, which executors would keep for all later jobs.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    target_tasks = max(
        total_bytes // TASK_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    task_bits = min(target_tasks.bit_length(), TASK_BITS)
    routing = Routing(min(task_bits, SHARD_BITS), max(task_bits - SHARD_BITS, 0))
    member_schema = f"key {texts.schema['key'].dataType.simpleString()}, size bigint, fingerprint bigint"
    parcel_schema = f"""shard int, batch bigint, tokens binary, holders binary, counts binary,
                 members array<struct<{member_schema}>>, repeats binary"""
    result_schema = f"{member_schema}, tokens array<bigint>, counts array<bigint>" + (
        ", sketch binary" if sketch_fn else ""
    )

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in batches:
            for batch_slice in chunk_slices(
                record_batch["text"], BATCH_BYTES, 2**TEXT_BITS
            ):
                yield _build_count_requests(record_batch[batch_slice], hash_fn, routing)

    def process_responses(batch: pa.Table) -> pa.Table:
        members = _assign_shared_tokens(batch, routing)
        return (
            members.append_column(
                "sketch", sketch_fn(members["tokens"].combine_chunks())
            )
            if sketch_fn
            else members
        )

    # Responses identify a text by its index in a batch. Sorting ensures that a retried task builds the same batches.
    numbered = texts.sortWithinPartitions("key").withColumn(
        "number", monotonically_increasing_id()
    )
    parcels = numbered.mapInArrow(generate_requests, parcel_schema)
    # Shards are equally sized, so each gets its own task, and responses return to their source partition. Hash
    # partitioning would cause skew by assigning several shards or source partitions to the same task.
    if routing.part_bits:
        responses = _count_in_parts(parcels, routing)
    else:
        responses = (
            parcels.repartitionById(routing.tasks, "shard")
            .groupBy("shard")
            .applyInArrow(_count, parcel_schema)
        )
    responses_by_origin = responses.withColumn(
        "origin", expr(BATCH_PARTITION_EXPR)
    ).repartitionById(routing.tasks, "origin")
    return responses_by_origin.groupBy("origin", "batch").applyInArrow(
        process_responses, result_schema
    )


def _count_in_parts(parcels: DataFrame, routing: Routing) -> DataFrame:
    """Compute the same result as ``_count`` using two-stage aggregation.

    Each shard has as many relays as parts, and every relay and part runs in its own task.
    """
    num_parts = 2**routing.part_bits
    relay_id = expr(f"int(shard * {num_parts} + pmod(xxhash64(batch), {num_parts}))")
    parcels = checkpoint(parcels.withColumn("relay", relay_id))
    counts_schema = "relay int, part int, tokens binary, counts binary"

    def partition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(routing.tasks, partition_col).groupBy(partition_col)

    partial_counts = partition_and_group(parcels, "relay").applyInArrow(
        lambda relay_parcels: _count_relay_tokens(relay_parcels, routing), counts_schema
    )
    totals = partition_and_group(partial_counts, "part").applyInArrow(
        _merge_partial_counts, counts_schema
    )
    relay_groups = partition_and_group(parcels, "relay").cogroup(
        partition_and_group(totals, "relay")
    )
    return relay_groups.applyInArrow(
        lambda relay_parcels, relay_totals: _build_count_responses(
            relay_parcels, relay_totals, routing
        ),
        parcels.schema,
    )


def _build_count_requests(
    record_batch: pa.RecordBatch,
    hash_fn: Callable[[pa.Array], RaggedArray],
    routing: Routing,
) -> pa.RecordBatch:
    """Build a batch's request parcels, one per destination shard.

    ``holders`` stores each token's text index, or its negated count if the token repeats within the batch. One parcel
    also includes the metadata needed to decode the responses: the batch's members and the entries of those repeats.
    """
    entries, sizes, fingerprints = [], [], []
    for chunk in chunks(record_batch["text"]):
        hashes, bounds = hash_fn(chunk)
        text_indices = (parent_indices(bounds) + len(sizes)).view(np.uint64)
        entries.append((hashes & routing.tasks * 2**32 - 1) << TEXT_BITS | text_indices)
        sizes.extend(np.diff(bounds).tolist())
        fingerprints.append(segment_sums(hashes, bounds).view(np.int64))
    entries = np.concatenate(entries)
    entries.sort()

    runs = run_bounds(entries >> TEXT_BITS)
    first_entries = entries[runs[:-1]]
    counts = np.diff(runs)
    repeat_indices = np.flatnonzero(counts > 1)
    holders = (first_entries & 2**TEXT_BITS - 1).astype(np.int16)
    holders[repeat_indices] = -np.minimum(counts[repeat_indices], 2**15 - 1)

    members = to_struct_array(
        key=record_batch["key"],
        size=np.array(sizes),
        fingerprint=np.concatenate(fingerprints),
    )
    batch_id = record_batch["number"][0].as_py()
    metadata_shard = hash((batch_id, len(record_batch))) % 2**routing.shard_bits
    token_shards = (first_entries >> routing.sent_bits + TEXT_BITS).view(np.int64)
    shards = np.union1d(token_shards[run_bounds(token_shards)[:-1]], [metadata_shard])
    bounds = np.append(np.searchsorted(token_shards, shards), len(first_entries))
    metadata_bounds = counts_to_bounds(shards == metadata_shard)
    repeated_entries = entries[ranges(runs[repeat_indices], counts[repeat_indices])]
    return pa.record_batch(
        {
            "shard": shards.astype(np.int32),
            "batch": np.full(len(shards), batch_id),
            "tokens": to_binary_array(
                (first_entries >> TEXT_BITS & 2**routing.sent_bits - 1).astype(
                    routing.sent_type
                ),
                bounds,
            ),
            "holders": to_binary_array(holders, bounds),
            "counts": pa.nulls(len(shards), pa.binary()),
            "members": to_list_array(members, metadata_bounds * len(members)),
            "repeats": to_binary_array(
                repeated_entries, metadata_bounds * len(repeated_entries)
            ),
        }
    )


def _count(parcels: pa.Table) -> pa.Table:
    """Filter a shard's parcels to the tokens that occur more than once, and attach their counts."""
    tokens, bounds = _unpack_column(parcels, "tokens", np.uint32)
    holders, _ = _unpack_column(parcels, "holders", np.int16)
    return _filter_shared_tokens(
        parcels,
        bounds,
        _sum_counts_by_token(tokens, np.maximum(-holders, 1)),
        tokens=tokens,
        holders=holders,
    )


def _count_relay_tokens(parcels: pa.Table, routing: Routing) -> pa.Table:
    """Compute partial counts of the distinct tokens in a relay's batches, returning one row per part."""
    tokens, _ = _reconstruct_tokens(parcels, routing)
    holders, _ = _unpack_column(parcels, "holders", np.int16)
    order = np.argsort(tokens)
    runs = run_bounds(tokens[order])
    distinct_tokens = tokens[order[runs[:-1]]]
    counts = segment_sums(np.maximum(-holders, 1)[order], runs)
    bounds = run_bounds(distinct_tokens >> 32)
    return pa.table(
        {
            "relay": pa.repeat(parcels["relay"][0], len(bounds) - 1),
            "part": (distinct_tokens[bounds[:-1]] >> 32).astype(np.int32),
            "tokens": to_binary_array(distinct_tokens.astype(np.uint32), bounds),
            "counts": to_binary_array(_clip_to_uint32(counts), bounds),
        }
    )


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    """Merge a part's partial counts into corpus-wide totals, keeping the tokens that occur more than once."""
    tokens, bounds = _unpack_column(tallies, "tokens", np.uint32)
    counts, _ = _unpack_column(tallies, "counts", np.uint32)
    return _filter_shared_tokens(
        tallies, bounds, _sum_counts_by_token(tokens, counts), tokens=tokens
    )


def _build_count_responses(
    parcels: pa.Table, totals: pa.Table, routing: Routing
) -> pa.Table:
    """Filter a relay's parcels to the tokens present in ``totals``, and attach their counts."""
    tokens, bounds = _reconstruct_tokens(parcels, routing)
    holders, _ = _unpack_column(parcels, "holders", np.int16)
    counts = np.zeros(len(tokens), np.uint32)
    if len(totals):
        low_bits, part_bounds = _unpack_column(totals, "tokens", np.uint32)
        shared_tokens = (
            totals["part"].to_numpy().astype(np.uint64)[parent_indices(part_bounds)]
            << 32
            | low_bits
        )
        indices = (
            pc.index_in(tokens, pa.array(shared_tokens))
            .fill_null(len(shared_tokens))
            .to_numpy()
        )
        counts = np.append(
            _unpack_column(totals, "counts", np.uint32)[0], np.uint32(0)
        )[indices]
    return _filter_shared_tokens(
        parcels,
        bounds,
        counts,
        tokens=tokens & 2**routing.sent_bits - 1,
        holders=holders,
    )


def _sum_counts_by_token(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``counts`` by 32-bit token and return the token's total at each input position."""
    sorted_entries = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    order = sorted_entries.astype(np.uint32)
    runs = run_bounds(sorted_entries >> 32)
    totals = np.empty(len(tokens), np.uint32)
    totals[order] = np.repeat(
        _clip_to_uint32(segment_sums(counts[order], runs)), np.diff(runs)
    )
    return totals


def _clip_to_uint32(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 2**32 - 1).astype(np.uint32)


def _filter_shared_tokens(
    parcels: pa.Table, bounds: np.ndarray, counts: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Repack ``counts`` and the given columns into the parcels, keeping only entries with a count above one."""
    shared_indices = np.flatnonzero(counts > 1)
    for name, values in (columns | {"counts": counts}).items():
        blobs = to_binary_array(
            values[shared_indices], np.searchsorted(shared_indices, bounds)
        ).cast(parcels[name].type)
        parcels = parcels.set_column(parcels.column_names.index(name), name, blobs)
    return parcels


def _unpack_column(parcels: pa.Table, name: str, dtype: type) -> RaggedArray:
    return from_binary_array(parcels[name].combine_chunks(), dtype)


def _reconstruct_tokens(parcels: pa.Table, routing: Routing) -> RaggedArray:
    low_bits, bounds = _unpack_column(parcels, "tokens", routing.sent_type)
    return (
        np.repeat(parcels["shard"].to_numpy().astype(np.uint64), np.diff(bounds))
        << routing.sent_bits
        | low_bits,
        bounds,
    )


def _assign_shared_tokens(parcels: pa.Table, routing: Routing) -> pa.Table:
    """Decode a batch's responses into one row per text, with its shared tokens and their counts."""
    parcels = parcels.sort_by("shard")
    shared_tokens, _ = _reconstruct_tokens(parcels, routing)
    holders, _ = _unpack_column(parcels, "holders", np.int16)
    totals, _ = _unpack_column(parcels, "counts", np.uint32)
    repeated_entries, _ = _unpack_column(parcels, "repeats", np.uint64)
    members = pa.Table.from_struct_array(parcels["members"].combine_chunks().flatten())

    unique_in_batch = holders >= 0
    entries = np.sort(
        np.concatenate(
            [
                shared_tokens[unique_in_batch] << TEXT_BITS
                | holders[unique_in_batch].astype(np.uint64),
                repeated_entries,
            ]
        )
    )
    tokens = entries >> TEXT_BITS
    text_indices = (entries & 2**TEXT_BITS - 1).astype(np.uint16)
    counts = totals[np.searchsorted(shared_tokens, tokens)]
    order = np.lexsort((counts, text_indices))
    bounds = counts_to_bounds(np.bincount(text_indices, minlength=len(members)))
    for name, values in {"tokens": tokens, "counts": counts}.items():
        members = members.append_column(
            name, to_list_array(values[order].astype(np.int64), bounds)
        )
    return members
