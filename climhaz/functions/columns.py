"""Column expressions shared by the jobs. All are native Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The raw files mark a missing measurement with this value.
SENTINEL = -999.0

# Chronological split of the daily history, inclusive years.
SPLIT_YEARS = {"train": (2000, 2012), "validation": (2013, 2015), "test": (2016, 2018)}
TRAIN_START, TRAIN_END = "2000-01-01", "2012-12-31"
VALIDATION_START, VALIDATION_END = "2013-01-01", "2015-12-31"
TEST_START, TEST_END = "2016-01-01", "2018-12-31"


def clean_measure(c: Column | str) -> Column:
    """NaN and the -999 sentinel become NULL; every other value is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (c == F.lit(SENTINEL)), F.lit(None).cast("double")).otherwise(c)


def parse_day(c: Column | str, strict: bool = False) -> Column:
    """``yyyy-MM-dd`` text to DATE. Strict parsing fails the job on bad text;
    lenient parsing gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    if strict:
        day = F.try_to_date(c, "yyyy-MM-dd")
        return F.when(day.isNotNull() | c.isNull(), day).otherwise(
            F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), c)).cast("date"))
    return F.try_to_date(c, "yyyy-MM-dd")


def parse_day_any(c: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd", "yyyy/MM/dd", "MM-dd-yyyy")) -> Column:
    """Text in any of several formats to DATE; the first format that parses wins."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def date_between(c: Column | str, start: str, end: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def is_train(c: Column | str = "date") -> Column:
    return date_between(c, TRAIN_START, TRAIN_END)


def split_of(c: Column | str = "date", other: str | None = "other") -> Column:
    """'train' 2000-2012, 'validation' 2013-2015, 'test' 2016-2018, else ``other``."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(date_between(c, TRAIN_START, TRAIN_END), F.lit("train"))
        .when(date_between(c, VALIDATION_START, VALIDATION_END), F.lit("validation"))
        .when(date_between(c, TEST_START, TEST_END), F.lit("test"))
        .otherwise(F.lit(other))
    )


def date_from_year_doy(year: Column | str, doy: Column | str) -> Column:
    """Day ``doy`` (1-based, leap-aware) of ``year``."""
    year = F.col(year) if isinstance(year, str) else year
    doy = F.col(doy) if isinstance(doy, str) else doy
    return F.date_add(F.make_date(year.cast("int"), F.lit(1), F.lit(1)), doy.cast("int") - 1)


def season_of(month: Column) -> Column:
    """Dec-Feb 1, Mar-May 2, Jun-Sep 3, Oct-Nov 4."""
    return (
        F.when(month.isin(12, 1, 2), 1)
        .when(month.isin(3, 4, 5), 2)
        .when(month.isin(6, 7, 8, 9), 3)
        .otherwise(4)
    ).cast("int")


def monsoon_of(month: Column) -> Column:
    """1 in June to September, else 0."""
    return month.isin(6, 7, 8, 9).cast("int")


def wind_u(speed: Column, direction_deg: Column) -> Column:
    """Eastward wind component from speed and direction (degrees from north)."""
    return -speed * F.sin(F.radians(direction_deg))


def wind_v(speed: Column, direction_deg: Column) -> Column:
    """Northward wind component from speed and direction (degrees from north)."""
    return -speed * F.cos(F.radians(direction_deg))


def clip01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """``num / den`` as double, ``zero`` when the denominator is 0 or NULL."""
    fallback = F.lit(zero).cast("double") if zero is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(num.cast("double") / den.cast("double"))
