"""String expressions for formatting names, normalizing text and matching numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, nullif, trim

from tallyward.functions.columns import ColumnLike, column


def full_name(
    last_name: ColumnLike, first_name: ColumnLike, separator: str = ", "
) -> Column:
    """Concatenate last name, separator and first name. Return null if either name is null."""
    return concat(last_name, lit(separator), first_name)


def normalize_text(text: ColumnLike) -> Column:
    """Trim and lowercase the text, converting empty strings to null."""
    return nullif(lower(trim(text)), lit(""))


def is_integer(text: ColumnLike) -> Column:
    """Check whether the text is an optionally signed integer, ignoring surrounding spaces. Null input returns null."""
    return column(text).rlike(r"\A *[+-]?[0-9]+ *\z")


def matches_integer(text: ColumnLike, number: int) -> Column:
    """Match the text against a positive integer, allowing surrounding spaces, a plus sign and leading zeros."""
    return column(text).rlike(rf"\A *\+?0*{number} *\z")
