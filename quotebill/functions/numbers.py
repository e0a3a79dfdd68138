"""Lenient number parsing, money arithmetic and the bind ratio."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is computed as exact decimals and leaves the engine as double.
MONEY = "decimal(18,4)"


def lenient_int(text: Column) -> Column:
    """Text to integer: '2' and '2.0' give 2; '', junk and fractions give null."""
    value = F.trim(text).try_cast("decimal(38,10)")
    return F.when(value == F.floor(value), value.try_cast("int"))


def lenient_double(text: Column) -> Column:
    """Text to double; '', junk and blanks give null."""
    value = F.trim(text)
    return F.when(value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), value.try_cast("double"))


def money(value: Column) -> Column:
    """A price or amount as an exact decimal."""
    return value.cast(MONEY)


def cents(total: Column) -> Column:
    """Round an exact amount half-to-even to cents and hand it out as double."""
    return F.bround(total, 2).cast("double")


def bind_ratio(binds: Column, orders: Column) -> Column:
    """Whole-number bind percentage: (binds / orders) * 100 in doubles, rounded half to even.

    Spark's ``round`` rounds half up, and ``rint(binds * 100 / orders)`` differs in the
    last bit for some pairs, so the division comes first, as the billing rule states it.
    """
    return F.rint(binds.cast("double") / orders.cast("double") * F.lit(100.0)).cast("int")


def percent_text(ratio: Column) -> Column:
    """33 -> '33%'."""
    return F.concat(ratio.cast("string"), F.lit("%"))


def percent_value(text: Column) -> Column:
    """'33%' -> 33."""
    return F.regexp_replace(text, "%$", "").try_cast("int")
