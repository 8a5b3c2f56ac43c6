"""Scalability tests: skew handling, scan pruning, broadcast size limits and shared checkpoint storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from tallyward.models.charges import build_charge_data, build_itemized_charges
from tallyward.models.entities import bill_lines, bills, with_bill
from tallyward.models.lines import build_billing_lines
from tallyward.models.receipts import receipt_payer_labels
from tallyward.operators.copies import replicate_rows
from tallyward.operators.joins import broadcast_if_small, join_parent
from tallyward.operators.running import running_sum
from tallyward.quality.source_rules import relationship_failures
from tallyward.receivables.insurers import collection_worklist
from tallyward.receivables.unapplied import unapplied_cash_allocation
from tallyward.session import checkpoint, get_shared_folder
from tallyward.sources import Sources
from tallyward.year_end import final_bill
from tests.support.clinic import Clinic
from tests.support.compare import (
    assert_matches_definition,
    to_multiset,
    get_query_plan,
    settings,
    collect_shuffle_metrics,
)
from tests.support.tables import write_tables

# Simulate large tables with a few thousand rows: disable automatic broadcast joins and lower the AQE skew thresholds.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


def count_rows_per_partition(df) -> list[int]:
    return list(to_multiset(df.select(spark_partition_id())).values())


def test_skew_join_applies_between_aggregations_on_join_key(spark, as_if_large):
    children = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) as key", "hash(id) as value"
    )
    parents = (
        spark.range(100)
        .groupBy(expr("id div 2 as key"))
        .agg(F.max("id").alias("label"))
    )
    totals = (
        join_parent(children, parents, ["key"])
        .groupBy("key")
        .agg(F.sum("value"), F.max("label"))
    )

    assert len(totals.collect()) == 6_000
    assert "skew=true" in get_query_plan(totals)


def test_skew_join_splits_lines_of_large_bill(spark, folder_of, as_if_large):
    src = Sources.from_folder(spark, folder_of(Clinic().bill(1).bill(2).tables))
    skewed_lines = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "bigint(if(id > 0, 1, 2)) as tran_id", "id as sr_id"
    )
    src = src.with_tables(billing_detail=skewed_lines.to(src["billing_detail"].schema))
    line_counts = (
        with_bill(bill_lines(src), bills(src))
        .groupBy("patient_id")
        .agg(count("*"), F.max("sr_id"))
    )

    assert to_multiset(line_counts) == {(1, 60_000, 59_999): 1}
    assert "skew=true" in get_query_plan(line_counts)


def test_aggregates_billion_row_join_fanout_without_materializing_it(spark, folder_of):
    tables = Clinic().bill(1).line().payer().tables
    duplicated_tables = {
        name: rows * 1000 for name, rows in tables.items() if name.startswith("billing")
    }
    src = Sources.from_folder(spark, folder_of(tables | duplicated_tables))

    assert to_multiset(build_charge_data(src).select("cpt_count", "patient_count")) == {
        (1000**3, 1): 1
    }


def test_running_sum_distributes_single_group_across_partitions(spark, as_if_large):
    sums = running_sum(spark.range(8000), [], ["id"], total="id").filter(
        "total = id * (id + 1) / 2"
    )

    partition_sizes = count_rows_per_partition(sums)
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1500
    main_branch_plan = get_query_plan(sums).partition("BroadcastExchange")[0]
    assert main_branch_plan.count("Exchange") == 1


def test_replicate_rows_distributes_single_row_across_partitions(spark):
    partition_sizes = count_rows_per_partition(
        replicate_rows(spark.range(1).withColumn("n", lit(5000)), "n", chunk=50)
    )

    assert sum(partition_sizes) == 5000 and len(partition_sizes) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_broadcast_if_small_respects_row_limit(spark, as_if_large):
    def get_join_plan(limit):
        return get_query_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10), limit), "id")
        )

    assert "Broadcast" in get_join_plan(limit=10) and "Broadcast" not in get_join_plan(
        limit=9
    )


def test_broadcasts_master_table_only_if_files_are_known_to_be_small(
    spark, tmp_path, as_if_large
):
    src = Sources.from_folder(
        spark, write_tables(tmp_path / "a folder with spaces", Clinic().tables)
    )
    unknown_size_src = src.with_tables(party_master=checkpoint(src["party_master"]))

    assert "Broadcast" in get_query_plan(receipt_payer_labels(spark, src))
    assert "Broadcast" not in get_query_plan(
        receipt_payer_labels(spark, unknown_size_src)
    )


def test_selecting_only_charges_prunes_receipts_and_first_visits(spark, messy):
    plan = get_query_plan(
        build_charge_data(Sources.from_folder(spark, messy)).select(
            "office_id", "charges"
        )
    )

    assert not [
        name
        for name in ("receipt_subdetail", "billing_aging", "ref_id", "total_ins_paid")
        if name in plan
    ]


def test_charge_model_scans_bill_lines_twice_without_sorting_lines_or_lookups(
    spark, messy
):
    plan = get_query_plan(build_charge_data(Sources.from_folder(spark, messy)))

    sort_aggregates = "".join(
        node for node in plan.split("\n\n")[1:] if ") SortAggregate" in node
    )
    assert len(re.findall(r"Location: .*/billing_detail", plan)) == 2
    assert not [
        name
        for name in ("billing_id", "form_flag", "provider#", "descr")
        if name in sort_aggregates
    ]


def test_charge_model_finds_duplicate_bills_and_payer_lines_without_sort_aggregate(
    spark, messy
):
    plan = get_query_plan(build_charge_data(Sources.from_folder(spark, messy)))

    assert not [
        node
        for node in plan.split("\n\n")[1:]
        if ") SortAggregate" in node and "tran_id" in node
    ]


def test_charge_model_does_not_shuffle_item_labels_or_partial_sums(
    spark, messy, as_if_large
):
    shuffles = collect_shuffle_metrics(
        build_charge_data(Sources.from_folder(spark, messy))
    )

    shuffled_columns = {
        name
        for shuffle in shuffles
        if "bill_no" in shuffle.columns
        for name in shuffle.columns
    }
    assert "adjusted_amt" in shuffled_columns and not shuffled_columns & {
        "cpt_descr",
        "cpt_created_by",
        "insurance_plan",
        "sum",
    }


def test_mart_shuffles_bill_lines_three_times_and_payer_lines_twice(
    spark, messy, as_if_large
):
    shuffles = collect_shuffle_metrics(final_bill(spark, messy))

    assert sum("resp_party_type" in shuffle.columns for shuffle in shuffles) == 3
    assert sum("adjusted_amt" in shuffle.columns for shuffle in shuffles) == 2


def test_foreign_key_checks_avoid_sorts_and_scale_partitions_with_table_size(
    spark, messy, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "tallyward.sources.tables.file_size", lambda spark, uri: 32 * 1024**2
    )

    failures = relationship_failures(spark, messy)

    assert (
        min(
            shuffle.partitions
            for shuffle in collect_shuffle_metrics(failures)
            if "line_id" in shuffle.columns
        )
        > 20
    )
    assert "Sort" not in get_query_plan(failures)
    assert_matches_definition(failures, "relationship_failures", messy)


def test_allocation_does_not_shuffle_settled_bills_or_applied_receipts(
    spark, folder_of, as_if_large, monkeypatch
):
    clinic = (
        Clinic()
        .bill(0)
        .line()
        .payer()
        .owed(70)
        .receipt(0, paid_by="P", patient_id=1, unapply_amount=50)
    )
    for record_id in range(1, 500):
        clinic.bill(record_id).receipt(
            record_id, paid_by="P", patient_id=1, unapply_amount=0
        )
    source = folder_of(clinic.tables)
    assert to_multiset(unapplied_cash_allocation(spark, source)) == {(1, 0, 0, 50): 1}

    monkeypatch.setattr(
        "tallyward.receivables.unapplied.allocate_oldest_first", lambda *args: args[:2]
    )

    for input_df in unapplied_cash_allocation(spark, source):
        assert sum(shuffle.rows for shuffle in collect_shuffle_metrics(input_df)) < 50


def test_bill_lines_are_numbered_before_label_lookup(spark, messy, as_if_large):
    shuffles = collect_shuffle_metrics(
        build_billing_lines(Sources.from_folder(spark, messy))
    )

    assert not {name for shuffle in shuffles for name in shuffle.columns} & {
        "cpt_descr",
        "cpt_created_by",
    }


def test_null_join_keys_are_distributed_across_partitions(spark, as_if_large):
    children = spark.range(800).selectExpr("id", "if(id = 0, 0L, null) as key")
    parents = spark.range(1).selectExpr("id as key", "7 as label")

    joined = join_parent(children, parents, ["key"], spread_nulls_by=["id"])

    assert max(count_rows_per_partition(joined)) < 200 and to_multiset(
        joined.select("label")
    ) == {(7,): 1, (None,): 799}


def test_unused_label_lookups_are_pruned(spark, messy):
    plan = get_query_plan(
        build_itemized_charges(Sources.from_folder(spark, messy)).select(
            "office_id", "charges"
        )
    )

    assert "party_master" not in plan and "patient_type_detail" not in plan


def test_worklist_pushes_down_filter_and_limits_before_shuffle(spark, messy):
    plan = get_query_plan(collection_worklist(spark, messy))

    assert "EqualTo(is_pending,1)" in plan and "100, Partial" in plan


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
