"""Price and quantity arithmetic, in exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(13, 2)
NINETY = Decimal("0.90")


def price_ending(value: Column) -> Column:
    """Ninety-cent ending: ``floor(value) + 0.90``. Floor goes toward minus infinity, so
    10.95 gives 10.90 (a price can go down) and -1.50 gives -1.10."""
    return (F.floor(value) + F.lit(NINETY)).cast(PRICE)


def channel_prices(price: Column, multiplier: Decimal) -> tuple[Column, Column]:
    """Retail (price times the multiplier) and wholesale prices with the ninety-cent
    ending. A missing or zero price gives 0.00 for both."""
    usable = price.isNotNull() & (price != 0)
    zero = F.lit(Decimal("0.00")).cast(PRICE)
    b2c = F.when(usable, price_ending(price * F.lit(Decimal(multiplier)))).otherwise(zero)
    b2b = F.when(usable, price_ending(price)).otherwise(zero)
    return b2c.cast(PRICE), b2b.cast(PRICE)


def round_half_away(value: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(value, 0)


def to_int32(value: Column) -> Column:
    """Whole-number decimal to int; values outside the 32-bit range become NULL so that
    the load step can reject the row instead of failing the job."""
    return F.try_cast(value, "int") if hasattr(F, "try_cast") else value.try_cast("int")
