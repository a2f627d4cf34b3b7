"""Helpers for doubles that are serialized to JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding is a no-op.
_CENT_PRECISION_LIMIT = 2.0**46
_VELTKAMP_FACTOR = 2.0**27 + 1


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values, which JSON cannot represent, with null."""
    return when(F.abs(number) < float("inf"), number)


def round_to_cents(number: Column) -> Column:
    """Round a double's exact value to two decimals, ties to even. Return null if it is not finite.

    ``bround`` rounds the shortest decimal representation instead, so it rounds 2.675 (really 2.67499...) up to 2.68.
    This function computes the exact rounding error of ``number * 100`` (Dekker, 1971) to resolve apparent ties.
    """
    cents = number * 100
    scaled = number * _VELTKAMP_FACTOR
    high = scaled - (scaled - number)
    error = (high * 100 - cents) + (number - high) * 100
    is_false_tie = (F.abs(cents - rint(cents)) == 0.5) & (error != 0)
    rounded_cents = when(is_false_tie, cents + signum(error) / 2).otherwise(rint(cents))
    return when(F.abs(number) < _CENT_PRECISION_LIMIT, rounded_cents / 100).otherwise(
        finite_or_null(number)
    )
