"""Test the generic operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql import functions as F

from tallyward.operators import assertions
from tallyward.operators.allocation import allocate_oldest_first
from tallyward.operators.components import connected_components
from tallyward.operators.cooccurrence import count_cooccurrences
from tallyward.operators.copies import deduplicate_with_count, replicate_rows
from tallyward.operators.factors import fit_row_factors
from tallyward.operators.intervals import split_overlapping_periods
from tallyward.operators.joins import join_parent
from tallyward.operators.quantiles import exact_quantiles
from tallyward.operators.running import running_max, running_sum
from tallyward.operators.subtotals import aggregate_with_subtotals
from tests.support.compare import to_multiset, settings
from tests.support.tables import create_dataframe

DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(20)]
GROUPS = [None, 1, 1, 1, 2, 3]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would put these small inputs in one partition so no group spans a boundary."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.mark.parametrize(("operator", "fold"), [(running_sum, sum), (running_max, max)])
@pytest.mark.parametrize("by", [["team"], []])
def test_running_aggregates_continue_across_partitions(spark, dice, operator, fold, by):
    rows = [
        (dice.choice(GROUPS), step, dice.choice([None, *range(-5, step)]))
        for step in range(300)
    ]
    values_by_group = defaultdict(list)
    expected = Counter()
    for team, step, value in rows:
        group_values = values_by_group[team if by else None]
        group_values += [] if value is None else [value]
        expected[team, step, value, fold(group_values) if group_values else None] += 1

    shuffled_df = create_dataframe(
        spark, "team int, step int, value int", dice.sample(rows, len(rows))
    )

    assert to_multiset(operator(shuffled_df, by, ["step"], so_far="value")) == expected


def test_exact_quantiles(spark, dice):
    rows = [
        (dice.choice(GROUPS), dice.choice([None, *range(40)])) for _ in range(300)
    ] + [(9, 5)]
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = Counter()
    for team in {team for team, _ in rows}:
        values = sorted(
            value for row_team, value in rows if row_team == team and value is not None
        )
        expected[
            team,
            len(values),
            *(values[ceil(len(values) * q) - 1] for q in quantiles.values()),
        ] += 1

    assert (
        to_multiset(
            exact_quantiles(
                create_dataframe(spark, "team int, value int", rows),
                ["team"],
                "value",
                "n",
                **quantiles,
            )
        )
        == expected
    )


@pytest.mark.parametrize("pay_ahead", [True, False])
def test_allocation_matches_sequential_fifo(spark, dice, pay_ahead):
    def generate_entries(count):
        rows = [
            (dice.choice(GROUPS), key, dice.choice([None, *DAYS]), dice.randint(1, 9))
            for key in range(count)
        ]
        return sorted(rows, key=lambda row: (row[2] or date.max, row[1]))

    credits = generate_entries(80)
    debts = generate_entries(80)
    balances = {key: amount for _, key, _, amount in debts}
    expected = Counter()
    for account, credit_id, paid_on, remaining in credits:
        for debt_account, debt_id, due_on, _ in debts:
            is_payable = debt_account == account and (
                pay_ahead or (due_on or date.max) <= (paid_on or date.max)
            )
            if is_payable and (allocated := min(remaining, balances[debt_id])):
                expected[account, credit_id, debt_id, allocated] += 1
                remaining, balances[debt_id] = (
                    remaining - allocated,
                    balances[debt_id] - allocated,
                )

    allocations_df = allocate_oldest_first(
        create_dataframe(
            spark, "account int, credit int, day date, amount decimal(18,2)", credits
        ),
        create_dataframe(
            spark, "account int, debt int, day date, amount decimal(18,2)", debts
        ),
        account=["account"],
        credit_id=["credit"],
        debt_id=["debt"],
        pay_ahead=pay_ahead,
    )

    assert to_multiset(allocations_df) == expected


@pytest.mark.parametrize("buffer_links", [100, 100_000])
def test_connected_components_of_long_chain_skewed_star_and_pair(
    spark, dice, buffer_links
):
    nodes = dice.sample(range(-(2**40), 2**40), 10_003)
    chain = nodes[:5000]
    star = nodes[5000:10_000]
    pair = nodes[10_000:10_002]
    isolated = nodes[-1]
    edges = [
        *zip(chain, chain[1:]),
        *zip([max(star)] * 5000, star),
        tuple(pair),
        tuple(pair),
        (isolated, isolated),
    ]
    dice.shuffle(edges)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        components_df = connected_components(
            create_dataframe(spark, "one bigint, other bigint", edges), buffer_links
        )

    assert to_multiset(components_df) == {
        (node, min(group)): 1 for group in (chain, star, pair) for node in group
    }


def test_cooccurrence_counts(spark, dice):
    baskets = [dice.sample("abcABéz", dice.randrange(7)) for _ in range(100)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    df = create_dataframe(
        spark, "items array<string>", [(basket,) for basket in baskets]
    )
    counts_df = count_cooccurrences(df, "items")

    assert to_multiset(counts_df) == {
        (*pair, count): 1 for pair, count in pair_counts.items()
    }


def test_iterative_proportional_fitting(spark, dice):
    cells = [
        (row, column, dice.randint(1, 9), dice.randint(0, 9))
        for row in range(4)
        for column in "abc"
    ]
    cells.append((9, "never paid", 5, 0))
    factors = defaultdict(lambda: 1.0)
    for axis, other_axis in [(0, 1), (1, 0), (0, 1), (1, 0), (0, 1)]:
        for key in {cell[axis] for cell in cells}:
            matching_cells = [cell for cell in cells if cell[axis] == key]
            divisor = sum(
                cell[2] * factors[cell[other_axis]] for cell in matching_cells
            )
            factors[key] = (
                sum(cell[3] for cell in matching_cells) / divisor if divisor else 0
            )

    df = create_dataframe(spark, "plan bigint, code string, asked int, paid int", cells)
    factors_df = fit_row_factors(df, "plan", "code", "asked", "paid", iterations=3)

    assert dict(factors_df.collect()) == pytest.approx(
        {row: factors[row] for row, *_ in cells}
    )


def test_split_periods_cover_each_day_once(spark, dice):
    periods = [
        (dice.choice([1, 2]), dice.choice(DAYS), dice.choice([None, *DAYS]), price)
        for price in range(20)
    ]
    prices = defaultdict(list)
    for key, first_day, last_day, price in periods:
        for day in (day for day in DAYS if last_day and first_day <= day <= last_day):
            prices[key, day].append(price)

    df = create_dataframe(
        spark, "key int, first_day date, last_day date, price int", periods
    )
    intervals = split_overlapping_periods(
        df, ["key"], F.count("*").alias("count"), F.min("price").alias("least")
    ).collect()

    assert Counter(
        (interval.key, day, interval["count"], interval.least)
        for interval in intervals
        for day in DAYS
        if interval.first_day <= day <= interval.last_day
    ) == {
        (*key, len(day_prices), min(day_prices)): 1
        for key, day_prices in prices.items()
    }


def test_deduplicate_then_replicate_restores_and_numbers_duplicates(spark):
    row_counts = {
        (1, "once"): 1,
        (2, None): 10,
        (3, "often"): 11,
        (4, "very often"): 95,
    }
    deduplicated_df = deduplicate_with_count(
        create_dataframe(
            spark, "key int, text string", list(Counter(row_counts).elements())
        ),
        ["key"],
        "n",
    )

    assert to_multiset(replicate_rows(deduplicated_df, "n", chunk=10).drop("n")) == {
        (*row, copy_number): 1
        for row, count in row_counts.items()
        for copy_number in range(1, count + 1)
    }


@pytest.mark.parametrize(
    ("nulls_match", "parent_of_null"), [(False, None), (True, "nobody")]
)
def test_join_parent_handles_null_keys(spark, nulls_match, parent_of_null):
    child_df = create_dataframe(spark, "key bigint", [(1,), (1,), (2,), (None,)])
    parent_df = create_dataframe(
        spark, "key bigint, name string", [(1, "one"), (None, "nobody")]
    )

    joined_df = join_parent(child_df, parent_df, ["key"], nulls_match=nulls_match)

    assert to_multiset(joined_df) == {
        (1, "one"): 2,
        (2, None): 1,
        (None, parent_of_null): 1,
    }


@pytest.mark.parametrize(
    ("child_type", "parent_type"),
    [("int", "bigint"), ("decimal(19,2)", "decimal(18,2)")],
)
def test_join_parent_matches_equal_keys_of_different_types(
    spark, child_type, parent_type
):
    child_df = create_dataframe(spark, f"key {child_type}", [(1,)])
    parent_df = create_dataframe(spark, f"key {parent_type}, name string", [(1, "one")])

    assert to_multiset(join_parent(child_df, parent_df, ["key"])) == {(1, "one"): 1}


def test_subtotals_distinguish_null_group_from_grand_total(spark):
    df = create_dataframe(spark, "team int, value int", [(1, 1), (1, 2), (None, 4)])
    levels = {"team": ["team"], "all": []}

    assert to_multiset(aggregate_with_subtotals(df, levels, F.sum("value"))).keys() == {
        ("team", 1, 3),
        ("team", None, 4),
        ("all", None, 7),
    }
    assert to_multiset(
        aggregate_with_subtotals(df.filter("false"), levels, F.count("value"))
    ) == {("all", None, 0): 1}


def test_assertions_return_violations(spark):
    df = create_dataframe(
        spark,
        "id int, flag string",
        [(1, "Y"), (1, "Y"), (1, "y"), (2, None), (None, "N"), (None, "N")],
    )
    parent_df = create_dataframe(spark, "parent int", [(1,), (1,), (None,)])

    assert to_multiset(assertions.find_null_rows(df, "id")) == {(None, "N"): 2}
    assert to_multiset(assertions.find_duplicate_keys(df, ["id"])) == {(1, 3): 1}
    assert to_multiset(assertions.find_duplicate_key_versions(df, ["id"])) == {
        (1, 3, 2): 1
    }
    assert to_multiset(assertions.find_unaccepted_values(df, "flag", ["Y", "N"])) == {
        ("y", 1): 1
    }
    assert to_multiset(
        assertions.find_orphaned_rows(df, "id", parent_df, "parent")
    ) == {(2, None): 1}
    assert to_multiset(
        assertions.find_orphaned_keys(df, ["id"], parent_df, ["parent"])
    ) == {(2, 1): 1}
