"""Award counts read from free awards text by the position of its numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AWARD_COLUMNS = ["oscars", "awards", "nominations"]


def integer_tokens(text: Column) -> Column:
    """White-space separated tokens made only of the digits 0-9, as integers.

    NULL text reads as '0'. Tokens such as '10.' or '1,000' do not count.
    """
    tokens = F.split(F.trim(F.coalesce(text, F.lit("0"))), r"\s+")
    digits = F.filter(tokens, lambda t: t.rlike("^[0-9]+$"))
    return F.transform(digits, lambda t: t.try_cast("bigint"))


def award_columns(text: Column) -> list[Column]:
    """oscars, awards, nominations: the 1st, 2nd and 3rd number, 0 where missing."""
    nums = integer_tokens(text)
    return [F.coalesce(F.get(nums, i), F.lit(0).cast("bigint")).alias(name) for i, name in enumerate(AWARD_COLUMNS)]
