"""First-in, first-out (FIFO) allocation of credits to debts, without iterating or joining the two.

Within an account, running totals map credits to consecutive intervals, and likewise debts. The amount a credit
pays towards a debt is the overlap of their intervals. Every overlap begins at the start of one of the intervals,
so a single sweep over the sorted start points finds them all.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, struct, when

from tallyward.functions.money import cast_to_total_type
from tallyward.operators.joins import union_by_name
from tallyward.operators.running import running_max, running_sum


def allocate_oldest_first(
    credits: DataFrame,
    debts: DataFrame,
    account: Sequence[str],
    credit_id: Sequence[str],
    debt_id: Sequence[str],
    pay_ahead: bool = True,
) -> DataFrame:
    """Allocate credits to debts in FIFO order, returning one row per matched pair with the amount ``allocated``.

    Both inputs need the ``account`` columns, a positive ``amount`` and a ``day``. They are ordered by day,
    nulls last, and then by their id columns, whose names must differ between the inputs.
    If ``pay_ahead`` is false, a credit pays only debts dated on or before it; any remainder stays unallocated.
    """
    entries = union_by_name(
        [
            credits.select(
                *account, *credit_id, "day", "amount", lit(True).alias("_is_credit")
            ),
            debts.select(
                *account, *debt_id, "day", "amount", lit(False).alias("_is_credit")
            ),
        ]
    )
    is_credit = col("_is_credit")
    overlaps = running_max(
        _cumulative_intervals(entries, account, [*credit_id, *debt_id], pay_ahead),
        account,
        ["_start", "_is_credit"],
        _credit=when(is_credit, struct("_end", *credit_id)),
        _debt=when(~is_credit, struct("_end", *debt_id)),
    ).filter("_credit._end > _start and _debt._end > _start")
    return overlaps.select(
        *account,
        *(f"_credit.{name}" for name in credit_id),
        *(f"_debt.{name}" for name in debt_id),
        cast_to_total_type(least("_credit._end", "_debt._end") - col("_start")).alias(
            "allocated"
        ),
    )


def _cumulative_intervals(
    entries: DataFrame,
    account: Sequence[str],
    id_columns: Sequence[str],
    pay_ahead: bool,
) -> DataFrame:
    """Compute the interval that each credit and debt covers in its account's running totals."""
    is_credit = col("_is_credit")
    amount = col("amount")
    running_credit = col("_credited")
    running_debt = col("_owed")
    unallocated = col("_lost")
    sort_keys = [col("day").asc_nulls_last(), "_is_credit", *id_columns]
    entries = running_sum(
        entries,
        account,
        sort_keys,
        _credited=when(is_credit, amount).otherwise(0),
        _owed=when(is_credit, 0).otherwise(amount),
    )
    credit_start = running_credit - amount
    credit_end = running_credit
    if not pay_ahead:
        # The credit left unallocated before an entry is the running maximum of the surplus of credits over debts.
        prior_surplus = (
            running_credit - running_debt - when(is_credit, amount).otherwise(-amount)
        )
        entries = running_max(entries, account, sort_keys, _lost=prior_surplus)
        credit_start = running_credit - amount - unallocated
        credit_end = least(running_credit - unallocated, running_debt)
    return entries.select(
        *account,
        *id_columns,
        "_is_credit",
        when(is_credit, credit_start).otherwise(running_debt - amount).alias("_start"),
        when(is_credit, credit_end).otherwise(running_debt).alias("_end"),
    ).filter("_end > _start")
