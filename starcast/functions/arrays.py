"""Array and map expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, map_from_arrays


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a typed array literal, which may be empty or contain nulls.

    The array is passed as a single JSON string that the optimizer constant-folds, rather than one
    expression per element, so query plans stay small even for wide feature vectors.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def named_map(columns: Mapping[str, Column | str]) -> Column:
    """Build a map from literal keys to column values. Explode it to unpivot the columns."""
    return map_from_arrays(lit(list(columns)), array(*columns.values()))
