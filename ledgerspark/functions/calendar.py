"""Calendar checks on the ledger's three date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_leap_year(year: Column | str = "year") -> Column:
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def days_in_month(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Length of the month in the Gregorian calendar; NULL for a bad month."""
    m = _col(month)
    return (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m == 2, F.when(is_leap_year(year), F.lit(29)).otherwise(F.lit(28)))
    )


def valid_month(month: Column | str = "month") -> Column:
    m = _col(month)
    return m.isNotNull() & m.between(1, 12)


def valid_period(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Year present and month 1 to 12."""
    return _col(year).isNotNull() & valid_month(month)


def valid_date(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """True when the three numbers form a real Gregorian date."""
    d = _col(day)
    return (
        _col(year).isNotNull()
        & valid_month(month)
        & d.isNotNull()
        & (d >= 1)
        & (d <= days_in_month(year, month))
    )


def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return _col(year) * 12 + (_col(month) - 1)


def quarter(month: Column | str = "month") -> Column:
    return ((_col(month) - 1) / 3).cast("int") + 1


def to_date(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """The date, for rows where ``valid_date`` holds; NULL otherwise."""
    return F.when(
        valid_date(year, month, day) & _col(year).between(1, 9999),
        F.make_date(_col(year).cast("int"), _col(month).cast("int"), _col(day).cast("int")),
    )


def weekday_name(date: Column) -> Column:
    """English day name, Monday to Sunday."""
    return F.date_format(date, "EEEE")
