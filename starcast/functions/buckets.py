"""Bucketing expressions for features and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, substring_index, when

# Weekday abbreviations used in check-in slots, indexed by weekday number.
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# Labels of the absolute-error bands 1 to 5, in stars.
ERROR_BANDS = (">=0 and <=1", ">1 and <=2", ">2 and <=3", ">3 and <=4", ">4 and <=5")


def weekday_of(slot: Column | str) -> Column:
    """Return the weekday (Sunday=0 to Saturday=6) of a slot like ``Fri-18``, or null if unknown."""
    map_entries = ", ".join(f"'{name}', {index}" for index, name in enumerate(WEEKDAYS))
    return expr(f"map({map_entries})")[substring_index(slot, "-", 1)]


def error_band(absolute_error: Column) -> Column:
    """Bucket an absolute error into bands 1 to 5. Band 5 also includes larger errors and NaN."""
    band = when(absolute_error <= 1, 1)
    for upper_bound in range(2, len(ERROR_BANDS)):
        band = band.when(absolute_error <= upper_bound, upper_bound)
    return band.otherwise(len(ERROR_BANDS))


def rating_count_bucket(rating_count: Column | str) -> Column:
    """Return the bucket label for a rating count, treating null as zero."""
    count = coalesce(rating_count, lit(0))
    return (
        when(count == 0, "0")
        .when(count <= 2, "1-2")
        .when(count <= 9, "3-9")
        .when(count <= 49, "10-49")
        .otherwise("50+")
    )


def half_star_floor(score: Column) -> Column:
    """Round a score down to the nearest multiple of 0.5."""
    # Doubles of magnitude >= 2**52 are already integers, and ``floor``'s bigint could overflow.
    return when(F.abs(score) < 2.0**52, floor(score * 2) / 2).otherwise(score)
