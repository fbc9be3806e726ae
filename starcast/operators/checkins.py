"""Check-in counts by weekday."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    substring_index,
)

from starcast.functions.buckets import WEEKDAYS, weekday_of


def _explode_slots(checkins: DataFrame) -> DataFrame:
    entries = checkins.select("business_id", explode("slots").alias("slot", "visits"))
    return entries.withColumn("weekday", weekday_of("slot"))


def valid_visits(checkins: DataFrame) -> DataFrame:
    """Return ``business_id``, ``weekday`` and ``visits`` per slot, dropping rows with any null."""
    return _explode_slots(checkins).select("business_id", "weekday", "visits").dropna()


def unknown_weekdays(checkins: DataFrame) -> DataFrame:
    """Count the entries and visits dropped for each slot prefix that is not a valid weekday."""
    return (
        _explode_slots(checkins)
        .filter("weekday IS NULL")
        .groupBy(substring_index("slot", "-", 1).alias("day_name"))
        .agg(count("*").alias("entries"), F.sum("visits").alias("visits"))
    )


def weekday_totals(checkins: DataFrame) -> DataFrame:
    """Return the ``total`` visits per business and weekday across all check-in rows."""
    visits = valid_visits(checkins)
    return visits.groupBy("business_id", "weekday").agg(F.sum("visits").alias("total"))


def totals_to_checkins(totals: DataFrame) -> DataFrame:
    """Convert the output of ``weekday_totals`` back to the check-in schema."""
    slots = create_map(lit(list(WEEKDAYS))[col("weekday")], "total")
    return totals.select("business_id", slots.alias("slots"))


def peak_weekdays(checkins: DataFrame) -> DataFrame:
    """Return each business's ``peak_weekday`` (earliest on a tie), ``peak_total`` and ``total``.

    Seven conditional sums in one aggregation need a single shuffle and, unlike two chained
    aggregations, also work on a streaming DataFrame.
    """
    sums = ", ".join(
        f"sum(if(weekday = {day}, visits, NULL))" for day in range(len(WEEKDAYS))
    )
    return (
        valid_visits(checkins)
        .groupBy("business_id")
        .agg(expr(f"array({sums})").alias("week"), F.sum("visits").alias("total"))
        .selectExpr(
            "business_id",
            "CAST(array_position(week, array_max(week)) - 1 AS int) AS peak_weekday",
            "array_max(week) AS peak_total",
            "total",
        )
    )
