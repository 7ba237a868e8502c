"""Conversion and aggregation of monetary amounts.

Amounts are summed in cents, stored as doubles. A double represents whole cents exactly up to ninety
trillion dollars, so totals do not drift with the number or order of rows. Unlike a decimal sum,
this stays on Spark's fast aggregation path and cannot raise an overflow error on an extreme value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tripmart.functions.values import ColumnOrName, as_column


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to cents without rounding."""
    return as_column(amount) * 100


def cents_to_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Convert cents to dollars, rounded to the cent. Nulls are preserved."""
    return F.round(amount_in_cents) / 100


def sum_cents_as_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Sum cents and convert to dollars, rounded to the cent; return 0 if there are no values."""
    return cents_to_dollars(coalesce(F.sum(amount_in_cents), lit(0.0)))


def sum_dollars(amount: ColumnOrName) -> Column:
    """Sum dollar amounts and round to the cent; return 0 if there are no values."""
    return sum_cents_as_dollars(cents(amount))
