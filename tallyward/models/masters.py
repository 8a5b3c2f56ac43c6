"""Lookups against the party and code master tables.

Their keys are unique. A table is broadcast if its files are small; otherwise Spark shuffles it and splits skewed keys.
"""

from pyspark.sql import DataFrame

from tallyward.functions.columns import ColumnLike, alias_columns
from tallyward.functions.text import full_name
from tallyward.sources import Sources


def get_parties(src: Sources, kind: str) -> DataFrame:
    """Return the parties of the given ``kind``: office, employee, referrer, plan or carrier."""
    return src["party_master"].filter(f"kind = '{kind}'")


def codes(src: Sources, kind: str) -> DataFrame:
    """Return the codes of the given ``kind``: procedure or patient_type."""
    return src["code_master"].filter(f"kind = '{kind}'")


def with_party(
    rows: DataFrame, src: Sources, kind: str, join_key: str, **labels: ColumnLike
) -> DataFrame:
    """Look up the party by ``join_key`` and add a column for each entry in ``labels``; unmatched rows get nulls."""
    lookup_df = get_parties(src, kind).select(
        alias_columns({join_key: "srno", **labels})
    )
    return rows.join(src.lookup("party_master", lookup_df), join_key, "left")


def with_code(
    rows: DataFrame,
    src: Sources,
    kind: str,
    join_key: str,
    how: str = "left",
    **labels: ColumnLike,
) -> DataFrame:
    """Look up the code by ``join_key`` and add a column per entry in ``labels``; an inner join drops unknown codes."""
    lookup_df = codes(src, kind).select(alias_columns({join_key: "code", **labels}))
    return rows.join(src.lookup("code_master", lookup_df), join_key, how)


def with_employee(
    rows: DataFrame,
    src: Sources,
    join_key: str,
    output_column: str,
    separator: str = ", ",
    **extra_labels: str,
) -> DataFrame:
    """Look up the employee by ``join_key`` and add their full name as ``output_column``."""
    return with_party(
        rows,
        src,
        "employee",
        join_key,
        **{output_column: full_name("name", "firstname", separator)},
        **extra_labels,
    )


def with_creator(
    rows: DataFrame, src: Sources, join_key: str, output_column: str
) -> DataFrame:
    """Add the name of the employee who created each row, in the billing system's format (no separator)."""
    return with_employee(rows, src, join_key, output_column, separator="")
