"""Pack records into bundles: Spark rows that each hold a set of compressed NumPy columns.

With one row per corpus token, Spark's per-row overhead would dominate runtime and disk usage.
Bundling records by destination shard reduces them to a few bytes each, while Spark still handles
grouping, retries and storage.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.arrays import run_starts
from starcast.sources.scratch import stage_with_metrics

_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int64(),
        "tag": pa.int64(),
        "total": pa.float64(),
        "payload": pa.binary(),
    }
)
BUNDLE_SCHEMA = from_arrow_schema(_SCHEMA)


class Bundle(NamedTuple):
    """Serialized columns of one ``kind`` for a ``shard``. Summing ``total`` needs no deserialization."""

    kind: str
    shard: int
    tag: int = 0
    total: float = 0.0
    payload: bytes = b""


def serialize_columns(*columns: np.ndarray) -> bytes:
    """Pickle and compress columns into a bundle payload."""
    return zstandard.compress(pickle.dumps(columns, 5), 1)


def partition_into_bundles(
    kind: str, shard_ids: np.ndarray, *columns: np.ndarray, tag: int = 0
) -> Iterator[Bundle]:
    """Partition records into one bundle per shard, preserving order within each shard."""
    sort_indices = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for row_indices in np.split(sort_indices, run_starts(shard_ids[sort_indices]))[1:]:
        payload = serialize_columns(*(column[row_indices] for column in columns))
        yield Bundle(kind, int(shard_ids[row_indices[0]]), tag, payload=payload)


def to_record_batch(bundles: Iterable[Bundle]) -> pa.RecordBatch:
    """Convert bundles to a record batch matching ``BUNDLE_SCHEMA``."""
    return pa.RecordBatch.from_struct_array(pa.array(list(bundles), pa.struct(_SCHEMA)))


class Shard:
    """The bundles assigned to one shard, deserialized lazily one at a time."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        self.number = rows["shard"][0].as_py()

    def each(self, kind: str) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        """Yield the tag and columns of each bundle of the given kind, ordered by tag."""
        rows = self._rows.filter(pc.equal(self._rows["kind"], kind)).sort_by("tag")
        for tag, payload in zip(rows["tag"].to_pylist(), rows["payload"], strict=True):
            yield tag, pickle.loads(zstandard.decompress(payload.as_py()))

    def all(self, kind: str) -> list[np.ndarray]:
        """Concatenate each column across all bundles of the given kind."""
        return [
            np.concatenate(chunks)
            for chunks in zip(*(columns for _, columns in self.each(kind)))
        ]


def filter_by_kind(bundles: DataFrame, *kinds: str) -> DataFrame:
    """Return only the bundles of the given kinds."""
    return bundles.where(col("kind").isin(*kinds))


def apply_by_shard(
    inputs: Iterable[DataFrame],
    shard_fn: Callable[[Shard], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Group bundles by shard and apply a function to each group."""
    grouped = reduce(DataFrame.union, inputs).groupBy("shard")
    return grouped.applyInArrow(
        lambda rows: shard_fn(Shard(rows)), from_arrow_schema(schema)
    )


def transform_shards(
    shard_fn: Callable[[Shard], Iterable[Bundle]], *inputs: DataFrame
) -> DataFrame:
    """Apply ``shard_fn`` to each shard and return the resulting bundles."""
    return apply_by_shard(
        inputs, lambda shard: pa.table(to_record_batch(shard_fn(shard))), _SCHEMA
    )


def run_step(
    shard_fn: Callable[[Shard], Iterable[Bundle]],
    *inputs: DataFrame,
    totals: Iterable[str] = ()
) -> tuple[DataFrame, dict[str, float]]:
    """Materialize the output of ``transform_shards`` and sum ``total`` for each kind in ``totals``."""
    sum_exprs = {
        kind: F.sum(when(col("kind") == kind, col("total"))) for kind in totals
    }
    return stage_with_metrics(
        transform_shards(shard_fn, *inputs), rows=count("*"), **sum_exprs
    )
