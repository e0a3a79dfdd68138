"""Calendar arithmetic and date/time parsing as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YYYYMMDD = r"^[0-9]{8}$"
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_HMS = r"^([0-9]{2}):([0-9]{2}):([0-5][0-9])$"


def parse_yyyymmdd(text: Column) -> Column:
    """8-digit ``yyyyMMdd`` text to a date; anything else, or an impossible date, is null."""
    return F.when(text.rlike(_YYYYMMDD), F.try_to_date(text, "yyyyMMdd"))


def parse_mdy(text: Column) -> Column:
    """Month/day/4-digit-year text (one or two digit month and day) to a date.

    ``''``, null, other layouts and impossible dates (02/30/2023) give null.
    """
    return F.when(text.rlike(_MDY), F.try_to_date(text, "M/d/yyyy"))


def combine_date_time(date: Column, time_text: Column) -> Column:
    """A date plus ``HH:mm:ss`` text to a zone-free timestamp.

    A null or ``''`` time means midnight; an unparsable time gives null; a null date null.
    """
    hour = F.regexp_extract(time_text, _HMS, 1)
    minute = F.regexp_extract(time_text, _HMS, 2)
    second = F.regexp_extract(time_text, _HMS, 3)
    timed = F.try_make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        hour.cast("int"), minute.cast("int"), second.cast("int"),
    )
    midnight = F.try_make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), F.lit(0), F.lit(0), F.lit(0)
    )
    return (
        F.when(date.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(time_text.isNull() | (time_text == ""), midnight)
        .when(time_text.rlike(_HMS), timed)
    )


def cycle_close_date(order_date: Column) -> Column:
    """Last day of the month two months after the order month (Jan -> Mar 31, Dec -> Feb 28/29)."""
    return F.last_day(F.add_months(F.trunc(order_date, "MM"), 2))


def yyyymm(date: Column) -> Column:
    """The month of a date as an integer ``yyyymm``."""
    return F.year(date) * 100 + F.month(date)


def yyyymmdd(date: Column) -> Column:
    """A date as an integer ``yyyymmdd``."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def month_first(date: Column) -> Column:
    return F.trunc(date, "MM")


def month_last(date: Column) -> Column:
    return F.last_day(date)
