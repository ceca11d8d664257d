"""Money expressions: whole-unit rounding, line amounts and value bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY, STAGED_PRICE

# Value bands of a line or order amount, as (upper bound, label); the first
# bound the amount is below wins, and anything else (1000 or more, or NULL)
# takes the last label.
VALUE_BANDS = (
    (100, "Small (<$100)"),
    (500, "Medium ($100-$500)"),
    (1000, "Large ($500-$1000)"),
)
TOP_BAND = "Extra Large (>$1000)"


def whole_units(price: Column) -> Column:
    """Round a price to whole currency units, halves away from zero.

    A decimal cast rounds half up (away from zero); an integer cast would
    truncate, so the cast goes to a scale-0 decimal.
    """
    return price.cast(STAGED_PRICE)


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity × whole-unit price, held in the warehouse's DECIMAL(10,0).

    Under ANSI mode an amount that does not fit raises, as an insert into the
    declared column would.
    """
    return (quantity.cast("decimal(20,0)") * price).cast(MONEY)


def value_band(amount: Column, bands=VALUE_BANDS, top: str = TOP_BAND) -> Column:
    """Label an amount with its band; NULL falls through to the top band."""
    expr = None
    for bound, label in bands:
        cond = amount < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))
