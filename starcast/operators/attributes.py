"""Flatten business attributes, build a vocabulary of boolean ones, and encode them as flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    map_values,
    transform,
    when,
)

from starcast.functions import strict_json
from starcast.functions.arrays import constant_array
from starcast.operators.skew import with_running_totals
from starcast.sources.scratch import stage_with_metrics

# Flag value for an attribute that is neither "True" (1) nor "False" (0).
UNKNOWN_FLAG = -1


def flatten_attributes(businesses: DataFrame) -> DataFrame:
    """Return one row per non-null attribute, flattening JSON objects one level deep.

    Non-string members are serialised as compact JSON.
    """
    entries = businesses.select("business_id", explode("attributes"))
    return _explode_entries(entries, members=col("nested")).drop(
        "key", "value", "nested"
    )


def _explode_entries(entries: DataFrame, members: Column) -> DataFrame:
    """Explode entries into name/value rows, expanding ``nested`` objects into ``members``."""
    value = col("value")
    nested = when(value.contains("{"), strict_json.object_members(value))
    attribute_map = when(isnull("nested"), create_map("key", "value")).otherwise(
        members
    )
    return (
        entries.withColumn("nested", nested)
        .select("*", explode(attribute_map).alias("attribute_name", "attribute_value"))
        .filter("attribute_value IS NOT NULL")
    )


def _boolean_attribute_names(businesses: DataFrame) -> DataFrame:
    # Entries repeat across businesses, so deduplicate them to parse each one only once.
    entries = (
        businesses.select(explode("attributes"))
        .filter("contains(value, 'False') OR contains(value, '{')")
        .distinct()
    )
    return (
        _explode_entries(entries, members=strict_json.string_members(col("value")))
        .filter(
            "contains(attribute_value, 'False') AND NOT contains(attribute_value, '{')"
        )
        .select("attribute_name")
        .distinct()
    )


def attribute_vocabulary(businesses: DataFrame) -> DataFrame:
    """Return attribute names with "False" for some business, indexed from 0 in code-point order."""
    indexed = with_running_totals(
        _boolean_attribute_names(businesses), [], ["attribute_name"]
    )
    return indexed.select(
        "attribute_name", col("preceding").cast("int").alias("flag_index")
    )


def fit_vocabulary(businesses: DataFrame) -> list[str]:
    """Collect the vocabulary as a list in flag order. It is only as long as one feature vector."""
    return sorted(
        row.attribute_name for row in _boolean_attribute_names(businesses).collect()
    )


def has_flags() -> Column:
    """Return whether a business has a top-level attribute that is exactly "True" or "False"."""
    has_boolean = arrays_overlap(map_values("attributes"), lit(["True", "False"]))
    return coalesce(has_boolean, lit(False))


def encode_flags(vocabulary: Sequence[str]) -> Column:
    """Encode the top-level attribute for each vocabulary name as 1, 0 or ``UNKNOWN_FLAG``."""
    value_to_flag = expr("map('True', 1, 'False', 0)")
    attributes = col("attributes")
    return transform(
        constant_array(vocabulary, "string"),
        lambda name: coalesce(value_to_flag[attributes[name]], lit(UNKNOWN_FLAG)),
    )


def attribute_flags(businesses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build the ``flags`` array for each business with at least one top-level boolean attribute.

    ``vocabulary`` is an ``attribute_vocabulary`` table of any size; it is joined, not collected.
    """
    vocabulary, metrics = stage_with_metrics(vocabulary, width=count("*"))
    boolean_attributes = (
        businesses.select(
            "business_id", explode("attributes").alias("attribute_name", "answer")
        )
        .filter("answer IN ('True', 'False')")
        .join(vocabulary, "attribute_name", "left")
    )
    entry = "if(flag_index IS NULL, NULL, (flag_index, int(answer = 'True') AS flag))"
    sparse_flags = expr(f"sort_array(collect_list({entry})) AS known")
    # Convert to a dense array by filling the gap before each known flag with UNKNOWN_FLAG.
    prev_indices = "slice(array_prepend(known.flag_index, -1), 1, size(known))"
    segments = f"""zip_with(known, {prev_indices}, (own, last) ->
        array_append(array_repeat({UNKNOWN_FLAG}, own.flag_index - last - 1), own.flag))"""
    padding = f"array_repeat({UNKNOWN_FLAG}, {metrics['width']})"
    dense_flags = (
        f"slice(concat(flatten({segments}), {padding}), 1, {metrics['width']}) AS flags"
    )
    return (
        boolean_attributes.groupBy("business_id")
        .agg(sparse_flags)
        .selectExpr("business_id", dense_flags)
    )
