"""Detect differences between web archive replicas using Merkle trees.

Each file has one tree. The leaves are record hashes, each level-0 node hashes the records starting in one offset range,
and each higher node hashes consecutive nodes of the level below. Replicas are compared top-down, descending only into
mismatched nodes. Trees are small tables, so each site can build its own and store it for later audits.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from tallyward.llm.warc import read_warc
from tallyward.operators.joins import union_by_name
from tallyward.session import checkpoint


class MerkleForest(NamedTuple):
    """One Merkle tree per replica and file. ``nodes`` has ``replica``, ``file``, ``level``, ``node`` and ``sha256``.

    A node's parent index is ``node // fanout``, and the roots are at level ``height``.
    """

    leaves: DataFrame
    nodes: DataFrame
    height: int
    fanout: int


def audit_replicas(
    spark: SparkSession,
    paths: Mapping[str, str],
    range_bytes: int = 2**16,
    fanout: int = 16,
) -> DataFrame:
    """Compare replicas, given as a mapping of name to directory, and report discrepancies; see ``locate_damage``."""
    records = union_by_name(
        read_warc(spark, path, payloads=False).withColumn("replica", lit(name))
        for name, path in paths.items()
    )
    return locate_damage(build_merkle_forest(records, range_bytes, fanout), list(paths))


def build_merkle_forest(
    records: DataFrame, range_bytes: int = 2**16, fanout: int = 16
) -> MerkleForest:
    """Build Merkle trees from ``read_warc`` rows with a ``replica`` column. The longest file determines the height."""
    if range_bytes < 1 or fanout < 2:
        raise ValueError("A range has at least 1 byte, and a node at least 2 children.")
    columns = [
        "replica",
        "file",
        "offset",
        "length",
        "sha256",
        "intact",
        "record_id",
        "url",
    ]
    leaves = checkpoint(
        records.selectExpr(*columns, f"offset div {range_bytes} as parent")
    )
    last_range = leaves.agg(F.max("parent")).first()[0] or 0
    levels = [_parents(leaves, "offset")]
    while fanout ** (len(levels) - 1) <= last_range:
        levels.append(
            _parents(
                levels[-1].withColumn("parent", expr(f"node div {fanout}")), "node"
            )
        )
    nodes = union_by_name(
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    )
    return MerkleForest(leaves, checkpoint(nodes), len(levels) - 1, fanout)


def find_mismatched_ranges(forest: MerkleForest, n_replicas: int) -> DataFrame:
    """Traverse the trees top-down and return ``file`` and ``parent`` for each range that differs between replicas."""
    mismatches = None
    for level in range(forest.height, -1, -1):
        nodes = forest.nodes.filter(col("level") == level).withColumn(
            "parent", expr(f"node div {forest.fanout}")
        )
        if mismatches is not None:
            nodes = nodes.join(mismatches, ["file", "parent"], "left_semi")
        compared = nodes.groupBy("file", "node").agg(
            _has_replica_mismatch(n_replicas).alias("differs")
        )
        mismatches = compared.filter("differs").select(
            "file", col("node").alias("parent")
        )
    return mismatches


def locate_damage(forest: MerkleForest, replicas: list[str]) -> DataFrame:
    """Return one row per faulty ``replica`` for each ``file`` and ``offset`` where the replicas differ.

    The intact version held by the most replicas is trusted, and ``repair_from`` names a replica that has it.
    ``record_id``, ``url`` and ``length`` come from that version, falling back to the replica's own. ``finding`` is one of

    - unreadable: the bytes at this offset are not an intact record;
    - missing: no record starts at this offset, e.g. because the file was truncated or lost;
    - altered: the record is intact but differs from the trusted version;
    - disputed: the record is intact, but the vote between versions is tied;
    - extra: most replicas have no record at this offset.

    Replicas must match byte for byte, so an insertion flags all subsequent records. Identical replicas, including empty
    ones, produce no rows. Corruption shared by all replicas is therefore not reported; use ``read_warc`` to detect it.
    """
    location_cols = ["file", "offset"]
    leaves = forest.leaves.join(
        find_mismatched_ranges(forest, len(replicas)), ["file", "parent"], "left_semi"
    )
    votes = (
        count_if("intact")
        .over(Window.partitionBy(*location_cols, "parent", "sha256"))
        .alias("votes")
    )
    replica_record = struct(
        "votes", "replica", "sha256", "intact", "length", "record_id", "url"
    )
    mismatches = (
        leaves.select("*", votes)
        .groupBy(*location_cols, "parent")
        .agg(
            _has_replica_mismatch(len(replicas)).alias("differs"),
            collect_list(replica_record).alias("copies"),
        )
        .filter("differs")
        .withColumns(
            {
                "best": array_max("copies"),
                "is_extra": 2 * size("copies") < len(replicas),
            }
        )
        .withColumn(
            "is_tied",
            expr(
                "exists(copies, it -> it.votes = best.votes and it.sha256 != best.sha256)"
            ),
        )
        .withColumn(
            "trusted",
            expr("if(best.intact and not is_tied and not is_extra, best, null)"),
        )
    )
    finding = expr("""case
        when own is null then if(is_extra or not best.intact, null, 'missing')
        when not own.intact then 'unreadable'
        when is_extra then 'extra'
        when is_tied then 'disputed'
        when own.sha256 != trusted.sha256 then 'altered' end""")
    return (
        mismatches.withColumn("name", explode(lit(replicas)))
        .withColumn("own", expr("get(filter(copies, it -> it.replica = name), 0)"))
        .select(
            col("name").alias("replica"),
            *location_cols,
            finding.alias("finding"),
            *(
                coalesce(f"trusted.{name}", f"own.{name}").alias(name)
                for name in ("length", "record_id", "url")
            ),
            col("trusted.replica").alias("repair_from"),
        )
        .filter("finding is not null")
    )


def _parents(children: DataFrame, position_col: str) -> DataFrame:
    """Build the parent nodes by hashing their children's positions and hashes, in position order."""
    ordered = sort_array(collect_list(struct(position_col, "sha256")))
    hash_input = array_join(
        transform(
            ordered, lambda x: concat_ws(":", x[position_col], F.hex(x["sha256"]))
        ),
        ",",
    )
    sha256 = unhex(sha2(concat(lit(f"{position_col}s "), hash_input), 256)).alias(
        "sha256"
    )
    return (
        children.groupBy("replica", "file", "parent")
        .agg(sha256)
        .withColumnRenamed("parent", "node")
    )


def _has_replica_mismatch(n_replicas: int) -> Column:
    return (count("*") < n_replicas) | (size(collect_set(F.hex("sha256"))) > 1)
