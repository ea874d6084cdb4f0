"""Calendar features: non-working days and cyclical date encodings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.literals import between, literal
from voltframe.functions.times import cyclical_encoding, easter_sunday
from voltframe.operators.rollups import aggregate

# Substring of the Swedish name for Ascension Day. It falls on a Thursday, and most people also take the Friday off.
BRIDGED_HOLIDAY = "Kristi"

# Swedish public holidays that can fall on a weekday, defined by (month, day) or by offset in days from Easter Sunday.
FIXED_HOLIDAYS = {
    "Nyårsdagen": (1, 1),
    "Trettondedag jul": (1, 6),
    "Första maj": (5, 1),
    "Nationaldagen": (6, 6),
    "Juldagen": (12, 25),
    "Annandag jul": (12, 26),
}
EASTER_HOLIDAYS = {"Långfredagen": -2, "Annandag påsk": 1, "Kristi himmelsfärdsdag": 39}
_HOLIDAY_EVES = {
    "Midsommarafton": "next_day(make_date(year, 6, 18), 'Friday')",
    "Julafton": "make_date(year, 12, 24)",
    "Nyårsafton": "make_date(year, 12, 31)",
}

# (name, SQL expression, period) of each cyclical feature. Monday is 0, and leap years also use a period of 365.
_CYCLICAL_FEATURES = (
    ("month", "month(date)", 12),
    ("day_of_year", "dayofyear(date)", 365),
    ("dow", "weekday(date)", 7),
)
_IS_WEEKEND = "weekday(date) >= 5"
_IS_BRIDGED_HOLIDAY = f"contains(holiday_name, {literal(BRIDGED_HOLIDAY)})"


def build_statutory_holidays(
    spark: SparkSession, first_year: int, last_year: int, include_eves: bool = False
) -> DataFrame:
    """Generate a `holidays` input table from the holiday rules; `include_eves` adds the three customary days off."""
    date_exprs = {
        name: f"make_date(year, {month}, {day})"
        for name, (month, day) in FIXED_HOLIDAYS.items()
    }
    date_exprs |= {
        name: f"date_add(easter, {offset})" for name, offset in EASTER_HOLIDAYS.items()
    }
    date_exprs |= _HOLIDAY_EVES if include_eves else {}
    holiday_structs = ", ".join(
        f"struct({expr} AS holiday_date, {literal(name)} AS holiday_name)"
        for name, expr in date_exprs.items()
    )
    years = spark.range(first_year, last_year + 1).selectExpr(
        "int(id) AS year", f"{easter_sunday('id')} AS easter"
    )
    return years.selectExpr(f"inline(array({holiday_structs}))")


def get_non_workdays(holidays: DataFrame, first: date, last: date) -> DataFrame:
    """Return the weekends and holidays in a date range, plus all bridge days in the years it spans.

    Each date gets one `reason`, in order of precedence: weekend, holiday, bridge.
    """
    date_spine = holidays.sparkSession.range((last - first).days + 1, numPartitions=1)
    weekends = date_spine.selectExpr(
        f"date_add({literal(first)}, int(id)) AS date"
    ).where(_IS_WEEKEND)
    holidays_in_range = holidays.where(between("holiday_date", first, last))
    bridged_holidays = holidays.where(
        f"{_IS_BRIDGED_HOLIDAY} AND year(holiday_date) BETWEEN {first.year} AND {last.year}"
    )
    candidates = (
        weekends.selectExpr("date", "'weekend' AS reason", "1 AS precedence")
        .union(holidays_in_range.selectExpr("holiday_date", "'holiday'", "2"))
        .union(
            bridged_holidays.selectExpr("date_add(holiday_date, 1)", "'bridge'", "3")
        )
    )
    return aggregate(candidates, ["date"], "min_by(reason, precedence) AS reason")


def add_calendar_features(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_workday` and sine/cosine encodings of month, day of year and weekday.

    The days off are safe to broadcast because there are at most 366 distinct dates per year.
    """
    last_day_off = f"date_add(holiday_date, IF({_IS_BRIDGED_HOLIDAY}, 1, 0))"
    days_off = holidays.selectExpr(
        f"explode(array(holiday_date, {last_day_off})) AS _day_off"
    ).distinct()
    cyclical_exprs = (
        f"{expr} AS {name}_{suffix}"
        for name, value_expr, period in _CYCLICAL_FEATURES
        for suffix, expr in zip(("sin", "cos"), cyclical_encoding(value_expr, period))
    )
    return df.join(F.broadcast(days_off), F.expr("date = _day_off"), "left").selectExpr(
        "* EXCEPT (_day_off)",
        f"int(_day_off IS NULL AND NOT {_IS_WEEKEND}) AS is_workday",
        *cyclical_exprs,
    )
