"""Binned training examples and the two aggregations that boosting runs over them.

Trees are grown from residual histograms and evaluated on sums of squared errors. Both are
accumulated as integers, and rows are sampled by a hash of their ids. The sums, and therefore the
trees, are deterministic regardless of partitioning, row order or task retries.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starcast.operators.trees import LEAF_MARKER, Tree
from starcast.session import compute_task_count
from starcast.sources.scratch import RollingCheckpoint

# An example's dataset split. Monitored examples are only evaluated and do not affect training.
ROLES = FITTED, HELD_OUT, MONITORED = range(3)

_RESIDUAL_BITS = 24
_ERROR_BITS = 44
_LINEAGE_STEPS = 10
# Reapplying up to this many nodes every round is cheaper than checkpointing the blocks.
_REPLAYED_NODES = 1000
_BYTE_VALUES = 256
_BLOCK_ROWS = 100_000
_MAX_TASK_ROWS = 2_500_000
# Above this many partitions, aggregate with a two-level treeReduce.
_MAX_FAN_IN = 64
_STORAGE = StorageLevel.MEMORY_AND_DISK

# The path from the root to a node: each split's feature, threshold and branch taken.
Path = tuple[tuple[int, float, int], ...]


class Sample(NamedTuple):
    """A fraction of the training examples, selected by their keys and a 64-bit salt."""

    share: float
    salt: int


@dataclass(frozen=True)
class Binning:
    """Candidate split thresholds for each feature, and the maximum absolute star rating."""

    cuts: Sequence[Sequence[float]]
    max_stars: float

    @property
    def edges(self) -> np.ndarray:
        """The upper edge of each bin, by feature."""
        max_bins = 1 + max(map(len, self.cuts))
        return np.array(
            [[*cuts, *[math.inf] * (max_bins - len(cuts))] for cuts in self.cuts]
        )

    @property
    def digits(self) -> list[tuple[int, int, int]]:
        """Each feature's byte index, stride and size; its bin is ``row[byte] // stride % size``.

        Features with few bins are packed into the same byte, so one histogram covers them all.
        """
        layout, spans = [], []
        for size in (len(cuts) + 1 for cuts in self.cuts):
            byte = next(
                (i for i, span in enumerate(spans) if span * size <= _BYTE_VALUES), None
            )
            if byte is None:
                byte, spans = len(spans), [*spans, 1]
            layout.append((byte, spans[byte], size))
            spans[byte] *= size
        return layout

    @property
    def unit(self) -> float:
        """The quantization step for residuals, a power of two."""
        return 2.0 ** (math.frexp(self.max_stars)[1] - _RESIDUAL_BITS)

    @property
    def squared_unit(self) -> float:
        """The quantization step for squared errors, a power of two."""
        return 2.0 ** (2 * math.frexp(self.max_stars)[1] - _ERROR_BITS)


class SplitRule(NamedTuple):
    """Constraints on a split, and the quantization step (``unit``) of the residual sums."""

    max_depth: int
    min_leaf_rows: int
    min_gain: float
    unit: float

    def best_split(self, left: np.ndarray) -> tuple[np.ndarray, tuple | None]:
        """Return a node's totals and its best split, if any, given its cumulative histogram."""
        scale = np.array([1, self.unit])[:, None, None]
        parent = left[:, :1, -1:]
        parent, left, right = parent * scale, left * scale, (parent - left) * scale

        def score(sums: np.ndarray) -> np.ndarray:
            return sums[1] ** 2 / (sums[0] + 1)

        has_min_rows = np.minimum(left[0], right[0]) >= self.min_leaf_rows
        gains = np.where(
            has_min_rows, score(left) + score(right) - score(parent), -np.inf
        )
        position, cut = np.unravel_index(gains.argmax(), gains.shape)
        split = (
            gains[position, cut],
            position,
            cut,
            (left[:, position, cut], right[:, position, cut]),
        )
        return parent.ravel(), split if gains[position, cut] >= self.min_gain else None


class _PackedRows:
    """Rows whose bins are packed into ``_bytes`` using the ``Binning.digits`` layout."""

    @classmethod
    def of_record(cls, record: dict) -> "_PackedRows":
        """Restore rows from their ``vars``, which executors can unpickle without this library."""
        instance = cls.__new__(cls)
        vars(instance).update(record)
        return instance

    def _members(
        self, tree: Tree, leaves: Sequence[int], rows: np.ndarray
    ) -> list[np.ndarray]:
        """Return the subset of ``rows`` in each of ``leaves``, skipping all other branches."""
        required_nodes, split_nodes = set(leaves), []
        for node in np.flatnonzero(tree.feature != LEAF_MARKER)[::-1].tolist():
            if (
                tree.left[node] in required_nodes
                or tree.left[node] + 1 in required_nodes
            ):
                required_nodes.add(node)
                split_nodes.append(node)
        node_rows = {0: rows}
        for node in reversed(split_nodes):
            child_rows = self._sides(
                node_rows.pop(node), tree.feature[node], tree.threshold[node]
            )
            node_rows[tree.left[node]], node_rows[tree.left[node] + 1] = child_rows
        return [node_rows[leaf] for leaf in leaves]

    def _sides(
        self, rows: np.ndarray, feature: int, threshold: float
    ) -> list[np.ndarray]:
        byte, stride, size = self._digits[feature]
        upper_edges = self._edges[feature, np.arange(_BYTE_VALUES) // stride % size]
        is_right = (upper_edges > threshold).take(self._bytes[byte].take(rows))
        return [rows.compress(~is_right), rows.compress(is_right)]


class BlockSample(_PackedRows):
    """The subset of a block used to fit one tree: residuals and sampled features of sampled rows."""

    def histograms(self, tree: Tree, nodes: Sequence[int]) -> np.ndarray:
        """Return row counts and residual sums, indexed by (statistic, node, sampled feature, bin)."""
        return self._histograms(
            self._members(tree, nodes, np.arange(len(self._residuals)))
        )

    def guessed_histograms(self, rule: SplitRule) -> dict[Path, np.ndarray]:
        """Compute histograms for the root and, speculatively, nodes under the best local splits."""
        histograms = {}
        level = {(): np.arange(len(self._residuals))}
        while level:
            histograms.update(
                zip(level, self._histograms([*level.values()]).swapaxes(0, 1))
            )
            parent_level, level = level, {}
            for path, rows in parent_level.items():
                _, split = rule.best_split(histograms[path].cumsum(axis=2))
                if split and len(path) + 1 < rule.max_depth:
                    _, position, cut, _ = split
                    condition = self._drawn[position], self._edges.item(
                        self._drawn[position], cut
                    )
                    for side, child_rows in enumerate(self._sides(rows, *condition)):
                        if len(child_rows) >= 2 * rule.min_leaf_rows:
                            level[(*path, (*condition, side))] = child_rows
        return histograms

    def _histograms(self, node_rows: Sequence[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(node_rows)
        num_nodes = len(node_rows)
        offsets = np.repeat(np.arange(num_nodes) * _BYTE_VALUES, [*map(len, node_rows)])
        residuals = self._residuals.take(rows).astype(float)
        histograms = np.zeros(
            (2, num_nodes, len(self._drawn), self._edges.shape[1]), np.int64
        )
        by_byte = {}
        for position, feature in enumerate(self._drawn):
            byte, stride, size = self._digits[feature]
            if byte not in by_byte:
                indices, length = (
                    offsets + self._bytes[byte].take(rows),
                    num_nodes * _BYTE_VALUES,
                )
                stats = np.int64(
                    [np.bincount(indices, w, length) for w in (None, residuals)]
                )
                by_byte[byte] = stats.reshape(2, num_nodes, -1)[
                    :, :, : self._spans[byte]
                ]
            by_bin = by_byte[byte].reshape(2, num_nodes, -1, size, stride)
            histograms[:, :, position, :size] = by_bin.sum(axis=(2, 4))
        return histograms


class Block(_PackedRows):
    """A batch of examples stored as flat arrays and passed between Spark and Python as one record."""

    def __init__(self, batch: pa.RecordBatch, binning: Binning):
        self._unit = binning.unit
        self._squared_unit = binning.squared_unit
        self._edges = binning.edges
        self._digits = binning.digits
        self._keys = batch["key"].to_numpy().view(np.uint64)
        self._star_values, codes = np.unique(
            batch["stars"].to_numpy(), return_inverse=True
        )
        self._star_codes = codes.astype(np.min_scalar_type(len(self._star_values)))
        self._roles = np.int8(batch["role"].to_numpy())
        # Use a scalar for all rows until a tree is added, to keep new blocks small.
        self._predictions = 0.0
        packed = batch["bins"].cast(pa.binary(len(binning.cuts)))
        width = len(binning.cuts)
        bins = np.frombuffer(
            packed.buffers()[1], np.uint8, len(packed) * width
        ).reshape(-1, width)
        self._spans = {byte: stride * size for byte, stride, size in self._digits}
        self._bytes = np.zeros((len(self._spans), len(packed)), np.uint8)
        for (byte, stride, size), column in zip(self._digits, bins.T, strict=True):
            if size > 1:
                self._bytes[byte] += column * np.uint8(stride)

    def draw(self, sample: Sample, drawn: Sequence[int]) -> BlockSample:
        """Sample training rows, keeping only the bytes that hold the ``drawn`` features."""
        hashes = self._keys * np.uint64(sample.salt | 1) >> 32
        rows = np.flatnonzero(
            (self._roles == FITTED) & (hashes < math.ceil(sample.share * 2**32))
        )
        residuals = np.rint(self._unexplained().take(rows) / self._unit)
        min_dtype = np.min_scalar_type(-1 - int(np.abs(residuals).max(initial=0)))
        required_bytes = {self._digits[feature][0] for feature in drawn}
        sampled = BlockSample()
        sampled._edges, sampled._digits, sampled._spans = (
            self._edges,
            self._digits,
            self._spans,
        )
        sampled._drawn, sampled._residuals = drawn, residuals.astype(min_dtype)
        sampled._bytes = {byte: self._bytes[byte].take(rows) for byte in required_bytes}
        return sampled

    def histograms(
        self, sample: Sample, tree: Tree, nodes: Sequence[int]
    ) -> np.ndarray:
        """See ``BlockSample.histograms``."""
        return self.draw(sample, tree.drawn.tolist()).histograms(tree, nodes)

    def add(self, *trees: Tree) -> None:
        """Add the trees' outputs to the running predictions."""
        get_bins = cache(self._bins)
        for tree in trees:
            self._predictions = self._predictions + tree.value.take(
                self._leaves(tree, get_bins)
            )

    def errors(self) -> list[tuple[int, int]]:
        """Return each role's example count and total squared error in ``squared_unit`` steps."""
        squares = np.rint(self._unexplained() ** 2 / self._squared_unit)
        # Sum the high and low bits separately to stay within a double's exact integer range.
        high_bits = np.floor(squares / 2**26)
        roles = self._roles.astype(np.intp)
        sums = (
            np.bincount(roles, w, len(ROLES))
            for w in (None, high_bits, squares - high_bits * 2**26)
        )
        return [
            (int(count), (int(high) << 26) + int(low))
            for count, high, low in zip(*sums)
        ]

    def _leaves(self, tree: Tree, get_bins: Callable[[int], np.ndarray]) -> np.ndarray:
        """Return each row's leaf. Column scans are faster than row lists if node ids fit a byte."""
        node_ids = np.zeros(len(self._keys), np.min_scalar_type(len(tree.feature)))
        if node_ids.dtype == np.uint8:
            for node in np.flatnonzero(tree.feature != LEAF_MARKER).tolist():
                feature = tree.feature.item(node)
                left_offset = np.uint8(tree.left[node] - node)
                split_bin = int(
                    self._edges[feature].searchsorted(tree.threshold[node], "right")
                )
                is_right = (get_bins(feature) >= split_bin).view(np.uint8)
                node_ids += (node_ids == node).view(np.uint8) * (left_offset + is_right)
            return node_ids
        leaves = np.flatnonzero(tree.feature == LEAF_MARKER)
        for leaf, rows in zip(
            leaves, self._members(tree, leaves, np.arange(len(node_ids)))
        ):
            node_ids[rows] = leaf
        return node_ids

    def _bins(self, feature: int) -> np.ndarray:
        byte, stride, size = self._digits[feature]
        shifted = self._bytes[byte] // stride
        return (
            shifted - shifted // size * size
            if self._spans[byte] > stride * size
            else shifted
        )

    def _unexplained(self) -> np.ndarray:
        return self._star_values.take(self._star_codes) - self._predictions


class Examples:
    """A distributed dataset with the ``Block`` interface, aggregated across blocks by Spark.

    Rows are packed into blocks once, so later passes need no row conversion or query planning.
    Transferring a block to Python costs more than aggregating it, so blocks are read once per tree,
    and each tree level scans cached samples a quarter of their size. When reapplying the pending
    trees becomes expensive, the blocks are checkpointed to shared storage with their running
    predictions. Use this as a context manager, inside a scratch scope.
    """

    def __init__(
        self,
        rows: DataFrame,
        binning: Binning,
        size: int,
        rule: SplitRule,
        side_by_side: int = 1,
    ):
        """Pack ``size`` rows of ``key`` (a hash of the ids), ``stars``, ``role`` and ``bins``."""
        spark = rows.sparkSession
        rows = rows.select("key", "stars", "role", "bins")
        rows = rows.coalesce(
            compute_task_count(spark, size, _BLOCK_ROWS * side_by_side, _MAX_TASK_ROWS)
        )
        packed = rows.mapInArrow(
            lambda batches: _pack_blocks(batches, binning), "block binary"
        )
        self.binning = binning
        self._rule = rule
        self._copy = RollingCheckpoint(spark)
        self.blocks = packed.rdd.map(lambda row: pickle.loads(row.block)).persist(
            _STORAGE
        )
        # Trees not yet applied to the blocks' predictions.
        self._pending = []
        self._draws = {}
        self._errors = None
        self._last_level = {}
        self._guessing, self._guessed = True, {}

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *_) -> None:
        self._forget()
        self.blocks.unpersist()

    def histograms(
        self, sample: Sample, tree: Tree, nodes: Sequence[int]
    ) -> np.ndarray:
        """See ``BlockSample.histograms``.

        During the root pass, each block also computes speculative histograms for likely
        descendants. A level that every block precomputed needs no extra pass. Speculation is
        permanently disabled after the first miss.
        """
        histograms = self._foreseen(sample, tree, nodes) if self._guessing else None
        self._guessing = histograms is not None
        histograms = histograms or self._by_difference(sample, tree, nodes)
        self._last_level = {sample: histograms}
        return np.stack([histograms[node] for node in nodes], axis=1)

    def add(self, *trees: Tree) -> None:
        """See ``Block.add``."""
        self._forget()
        self._pending = [*self._pending, *map(vars, trees)]
        num_nodes = sum(len(tree["feature"]) for tree in self._pending)
        if len(self._pending) >= _LINEAGE_STEPS and num_nodes > _REPLAYED_NODES:
            checkpointed = self._copy.replace(
                _map_records(self.blocks, _apply_trees, self._pending)
            )
            self.blocks.unpersist()
            self.blocks, self._pending = checkpointed.persist(_STORAGE), []

    def errors(self) -> list[tuple[int, int]]:
        """See ``Block.errors``. No pass is needed if histograms were computed since ``add``."""
        if self._errors is None:
            self._total(_map_records(self.blocks, _errors, self._pending))
        return self._errors

    def _foreseen(
        self, sample: Sample, tree: Tree, nodes: Sequence[int]
    ) -> dict | None:
        if sample not in self._guessed:
            sampled = self._draw(sample, tree)
            used = self._used_bins(tree)
            compact = self._total(
                _map_records(sampled, _speculative_histograms, tuple(self._rule), used)
            )
            self._guessed = {
                sample: {path: _pad_histogram(compact[path], used) for path in compact}
            }
        cached = self._guessed[sample]
        paths = _node_paths(tree)
        if any(paths[node] not in cached for node in nodes):
            return None
        return {node: cached[paths[node]] for node in nodes}

    def _by_difference(self, sample: Sample, tree: Tree, nodes: Sequence[int]) -> dict:
        """Use histogram subtraction: if a parent is cached, aggregate only its smaller child."""
        parent_histograms = self._last_level.get(sample, {})
        derivable = {}
        for parent in parent_histograms:
            if tree.feature[parent] != LEAF_MARKER:
                left = int(tree.left[parent])
                smaller, larger = sorted([left, left + 1], key=tree.rows.item)
                derivable[larger] = parent, smaller
        to_scan = sorted({derivable[n][1] if n in derivable else n for n in nodes})
        histograms = dict(
            zip(to_scan, self._count(sample, tree, to_scan).swapaxes(0, 1), strict=True)
        )
        for node in derivable.keys() & set(nodes):
            parent, sibling = derivable[node]
            histograms[node] = parent_histograms[parent] - histograms[sibling]
        return histograms

    def _count(self, sample: Sample, tree: Tree, nodes: Sequence[int]) -> np.ndarray:
        if sample not in self._draws:
            self._draws[sample] = self._draw(sample, tree).persist(_STORAGE)
        used = self._used_bins(tree)
        (compact,) = self._total(
            _map_records(self._draws[sample], _sums, vars(tree), nodes, used)
        ).values()
        return _pad_histogram(compact, used)

    def _draw(self, sample: Sample, tree: Tree) -> RDD:
        return _map_records(
            self.blocks, _drawn, self._pending, tuple(sample), tree.drawn.tolist()
        )

    def _used_bins(self, tree: Tree) -> np.ndarray:
        num_bins = np.array([len(cuts) + 1 for cuts in self.binning.cuts])
        return np.arange(num_bins.max()) < num_bins[tree.drawn, None]

    def _total(self, partials: RDD) -> dict:
        """Sum the per-block errors, and the histograms whose keys are present in every block."""
        reduce_fn = (
            partials.reduce
            if partials.getNumPartitions() <= _MAX_FAN_IN
            else partials.treeReduce
        )
        histograms, errors = reduce_fn(
            lambda a, b: (
                {key: a[0][key] + b[0][key] for key in a[0] if key in b[0]},
                a[1] + b[1],
            )
        )
        self._errors = [*map(tuple, errors)]
        return histograms

    def _forget(self) -> None:
        for sampled in self._draws.values():
            sampled.unpersist()
        self._draws, self._errors, self._last_level, self._guessed = {}, None, {}, {}


def _node_paths(tree: Tree) -> dict[int, Path]:
    paths = {0: ()}
    for node in np.flatnonzero(tree.feature != LEAF_MARKER).tolist():
        condition = tree.feature.item(node), tree.threshold.item(node)
        for side in (0, 1):
            paths[tree.left.item(node) + side] = (*paths[node], (*condition, side))
    return paths


def _pad_histogram(compact: np.ndarray, used: np.ndarray) -> np.ndarray:
    padded = np.zeros((*compact.shape[:-1], *used.shape), np.int64)
    padded[..., used] = compact
    return padded


def _map_records(records: RDD, step: Callable, *args) -> RDD:
    serialized_step = _serialize_step(step)

    def map_partition(partition: Iterator) -> Iterator:
        step_fn = pickle.loads(serialized_step)
        return (step_fn(record, *args) for record in partition)

    return records.mapPartitions(map_partition)


@cache
def _serialize_step(step: Callable) -> bytes:
    """Serialize a task function once, since serialization takes longer than a short pass."""
    return cloudpickle.dumps(step)


def _apply_trees(record: dict, trees: Sequence[dict]) -> dict:
    block = Block.of_record(record)
    block.add(*(Tree(**tree) for tree in trees))
    return vars(block)


def _errors(record: dict, trees: Sequence[dict]) -> tuple:
    return {}, np.array(Block.of_record(_apply_trees(record, trees)).errors(), object)


def _drawn(
    record: dict, trees: Sequence[dict], sample: tuple, drawn: Sequence[int]
) -> tuple:
    block = Block.of_record(_apply_trees(record, trees))
    return vars(block.draw(Sample(*sample), drawn)), np.array(block.errors(), object)


def _sums(drawn: tuple, tree: dict, nodes: Sequence[int], used: np.ndarray) -> tuple:
    record, errors = drawn
    return {
        "level": BlockSample.of_record(record).histograms(Tree(**tree), nodes)[
            :, :, used
        ]
    }, errors


def _speculative_histograms(drawn: tuple, rule: tuple, used: np.ndarray) -> tuple:
    record, errors = drawn
    histograms = BlockSample.of_record(record).guessed_histograms(SplitRule(*rule))
    return {path: histogram[:, used] for path, histogram in histograms.items()}, errors


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], binning: Binning
) -> Iterator[pa.RecordBatch]:
    """Combine batches into blocks of about ``_BLOCK_ROWS`` rows; yield each as one binary value."""
    for first_batch in batches:
        buffered = [first_batch]
        num_rows = len(first_batch)
        while num_rows < _BLOCK_ROWS and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            num_rows += len(batch)
        record = vars(Block(pa.concat_batches(buffered), binning))
        yield pa.record_batch({"block": [pickle.dumps(record)]})


def with_bins(rows: DataFrame, cuts: Sequence[Sequence[float]]) -> DataFrame:
    """Bucketize ``features`` into ``bins``: one byte each, the number of cuts below the value."""

    @arrow_udf("binary")
    def bucketize(vectors: pa.Array) -> pa.Array:
        columns = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).T
        )
        bins = np.column_stack([*map(np.searchsorted, cuts, columns)]).astype(np.uint8)
        buffers = [None, pa.py_buffer(bins)]
        return pa.Array.from_buffers(pa.binary(len(columns)), len(bins), buffers).cast(
            pa.binary()
        )

    return rows.withColumn("bins", bucketize("features"))
