"""Gradient-boosted regression trees with squared error loss and early stopping on a holdout set.

Round 0 predicts the mean rating. Each later round subsamples rows and features, and grows one tree
level by level from histograms of the residuals (Chen and Guestrin, 2016). A leaf with n rows and
residual sum g contributes rate * g / (n + 1), and the gain of a split is the increase in the sum
of g^2 / (n + 1). Training is deterministic given the examples and the seed.
"""

import json
import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, shiftrightunsigned, when, xxhash64

from starcast.operators.encoding import FeatureEncoder, EntityStats
from starcast.operators.examples import (
    FITTED,
    HELD_OUT,
    MONITORED,
    Binning,
    Examples,
    Sample,
    SplitRule,
)
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.trees import LEAF_MARKER, Tree
from starcast.sources.scratch import scratch_scope, stage

UNLIMITED_DEPTH = 2**31 - 1

_NODES_PER_PASS = 256


class LearningRatePolicy(Protocol):
    """A learning rate schedule and its early stopping criterion."""

    def rate_of(self, round_no: int) -> float:
        """Return the learning rate for a round, numbered from 1."""

    def should_stop(self, holdout_rmse: Sequence[float]) -> bool:
        """Return whether to stop, given the holdout RMSE of each round starting at round 0."""


@dataclass(frozen=True)
class Schedule:
    """Boosting hyperparameters. ``FULL_SCHEDULE`` has a lower rate and more rounds than default."""

    # Learning rate: the fraction of the residual that each tree corrects.
    rate: float = 0.3
    max_depth: int = 4
    max_rounds: int = 24
    # Stop early after this many rounds without improvement on the holdout set.
    patience: int = 8
    min_leaf_rows: int = 700
    min_gain: float = 1.0
    row_share: float = 0.7
    feature_share: float = 0.5
    holdout_share: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 < value <= 1 for value in (self.rate, self.row_share, self.feature_share)
        ):
            raise ValueError("rate, row_share and feature_share must lie in (0, 1].")
        if not 0 < self.holdout_share < 1:
            raise ValueError("holdout_share must lie in (0, 1).")
        if min(self.max_depth, self.max_rounds, self.patience, self.min_leaf_rows) < 1:
            raise ValueError(
                "max_depth, max_rounds, patience and min_leaf_rows must be positive."
            )

    def rate_of(self, round_no: int) -> float:
        """Return the constant learning rate."""
        return self.rate

    def should_stop(self, holdout_rmse: Sequence[float]) -> bool:
        """Return whether the best holdout RMSE has not improved for ``patience`` rounds."""
        return (
            len(holdout_rmse) - 1 - holdout_rmse.index(min(holdout_rmse))
            >= self.patience
        )


DEFAULT_SCHEDULE = Schedule()
FULL_SCHEDULE = Schedule(
    rate=0.01, max_depth=UNLIMITED_DEPTH, max_rounds=3000, patience=100
)


class Round(NamedTuple):
    """A round's tree and the RMSE after adding it. RMSE is None for a role with no examples."""

    tree: Tree
    depth: int
    train_rmse: float
    holdout_rmse: float
    monitored_rmse: float | None


def rounds_to_json(rounds: Sequence[Round]) -> str:
    """Serialize rounds to JSON that ``rounds_from_json`` restores losslessly."""
    return json.dumps([(tree.to_lists(), *metrics) for tree, *metrics in rounds])


def rounds_from_json(text: str) -> list[Round]:
    """Deserialize the output of ``rounds_to_json``."""
    return [
        Round(Tree.from_lists(tree), *metrics) for tree, *metrics in json.loads(text)
    ]


def best_round(rounds: Sequence[Round]) -> int:
    """Return the index of the earliest round with the lowest holdout RMSE."""
    return min(range(len(rounds)), key=lambda index: rounds[index].holdout_rmse)


def best_trees(rounds: Sequence[Round]) -> list[Tree]:
    """Return the trees up to and including the best round."""
    return [round_.tree for round_ in rounds[: best_round(rounds) + 1]]


def stage_examples(
    ratings: DataFrame,
    encoder: FeatureEncoder,
    cuts: Sequence[Sequence[float]],
    entity_stats: EntityStats | None = None,
) -> DataFrame:
    """Stage ratings as training examples: a hash of the ids, the stars and the feature bins."""
    keyed = ratings.select(*PAIR_KEY, xxhash64(*PAIR_KEY).alias("key"), "stars")
    return stage(encoder.binned(keyed, cuts, entity_stats).drop(*PAIR_KEY))


def deterministic_uniform(purpose: str, seed: int) -> Column:
    """Hash each example's key to a uniform value in [0, 1), so that sampling is reproducible."""
    return shiftrightunsigned(xxhash64("key", lit(f"{purpose}:{seed}")), 11) / 2.0**53


@dataclass(frozen=True)
class TrainingSet:
    """Examples tagged with a ``role``, along with their row count and checksum."""

    rows: DataFrame
    binning: Binning
    size: int
    checksum: int

    @classmethod
    def split(
        cls,
        examples: DataFrame,
        cuts: Sequence[Sequence[float]],
        schedule: Schedule,
        monitored: DataFrame | None = None,
    ) -> "TrainingSet":
        """Randomly split examples into training and holdout sets.

        The lowest random value is always held out and the highest never is, so neither is empty.
        """
        random_value = deterministic_uniform("holdout", schedule.seed)
        df = examples.withColumn("lot", random_value)
        if monitored is not None:
            df = df.unionByName(monitored, allowMissingColumns=True)
        size, min_random, max_random, max_stars, checksum = df.selectExpr(
            "count(*)",
            "min(lot)",
            "max(lot)",
            "max(abs(stars)) FILTER (WHERE lot IS NOT NULL)",
            "sum(hash(key, float(stars), bins, lot) & 65535)",
        ).first()
        if min_random == max_random:
            raise ValueError(
                "There are no training ratings to fit a model to and to hold out."
            )
        is_holdout = col("lot").between(
            min_random, max(schedule.holdout_share, min_random)
        )
        role = when(is_holdout & (col("lot") < max_random), HELD_OUT).otherwise(FITTED)
        df = df.withColumn("role", when(isnull("lot"), MONITORED).otherwise(role))
        return cls(df.drop("lot"), Binning(cuts, max_stars), size, checksum)


def boost(
    training_set: TrainingSet,
    schedule: Schedule,
    lr_policy: LearningRatePolicy | None = None,
    *,
    earlier: Sequence[Round] = (),
    on_progress: Callable[[list[Round]], None] | None = None,
    progress_rounds: int = 100,
    side_by_side: int = 1,
) -> list[Round]:
    """Train until ``lr_policy`` stops early or ``max_rounds`` is reached, and return all rounds.

    ``lr_policy`` defaults to the schedule. Training resumes from the ``earlier`` rounds.
    ``on_progress`` is called with all rounds so far at multiples of ``progress_rounds`` and at the
    end.

    Each tree level takes at most one distributed aggregation. ``side_by_side`` is the number of
    concurrent fits. They share the cores, so each launches fewer, larger tasks.
    """
    rounds, builder = list(earlier), _TreeBuilder(
        schedule, lr_policy or schedule, training_set.binning
    )
    df = training_set.rows
    binning = training_set.binning
    size = training_set.size
    with (
        scratch_scope(df.sparkSession),
        Examples(df, binning, size, builder.rule, side_by_side) as examples,
    ):
        if earlier and not builder.is_done([round_.holdout_rmse for round_ in earlier]):
            examples.add(*(round_.tree for round_ in earlier))
        while not builder.is_done(errors := [round_.holdout_rmse for round_ in rounds]):
            last_round = progress_rounds * math.ceil(
                max(len(rounds), 1) / progress_rounds
            )
            rounds += builder.rounds(examples, errors, last_round)
            if on_progress:
                on_progress(rounds)
    return rounds


@dataclass(frozen=True)
class _TreeBuilder:
    schedule: Schedule
    pace: LearningRatePolicy
    binning: Binning

    @property
    def rule(self) -> SplitRule:
        """The split constraints defined by the schedule."""
        limits = (
            self.schedule.max_depth,
            self.schedule.min_leaf_rows,
            self.schedule.min_gain,
        )
        return SplitRule(*limits, self.binning.unit)

    def is_done(self, errors: Sequence[float]) -> bool:
        """Return whether training is complete, given the holdout error of each round so far."""
        reached_max_rounds = len(errors) > self.schedule.max_rounds
        return bool(errors) and (reached_max_rounds or self.pace.should_stop(errors))

    def rounds(
        self, examples: Examples, errors: Sequence[float], last_round: int
    ) -> list[Round]:
        """Train and return new rounds up to ``last_round``, given the holdout errors so far."""
        errors, rounds = list(errors), []
        pending = (
            self._grow(examples, len(errors)) if errors else (self._mean(examples), 0)
        )
        while len(errors) <= last_round and not self.is_done(errors):
            tree, depth = pending
            examples.add(tree)
            # Grow the next tree early, because its first pass also evaluates the current one.
            if len(errors) < min(last_round, self.schedule.max_rounds):
                pending = self._grow(examples, len(errors) + 1)
            rmse = [
                (
                    math.sqrt(sse * self.binning.squared_unit / row_count)
                    if row_count
                    else None
                )
                for row_count, sse in examples.errors()
            ]
            errors.append(rmse[HELD_OUT])
            rounds.append(Round(tree, depth, *rmse))
        return rounds

    def _mean(self, examples: Examples) -> Tree:
        histograms = examples.histograms(
            Sample(1, 0), _tree_from_nodes([0], [_Node()]), [0]
        )
        count, total = histograms.sum(axis=(1, 2, 3)).tolist()
        return _tree_from_nodes(
            [], [_Node(value=total * self.binning.unit / count, rows=count)]
        )

    def _grow(self, examples: Examples, round_no: int) -> tuple[Tree, int]:
        schedule = self.schedule
        rate = self.pace.rate_of(round_no)
        salt = random.Random(f"rows {schedule.seed}:{round_no}").getrandbits(64)
        sample = Sample(schedule.row_share, salt)
        features = self._draw_features(round_no)
        edges, nodes, frontier, depth = self.binning.edges, [_Node()], [0], 0

        def make_leaf(row_count: float, residual_sum: float) -> _Node:
            return _Node(
                value=rate * residual_sum / (row_count + 1), rows=int(row_count)
            )

        while frontier and depth < schedule.max_depth:
            first_child = len(nodes)
            for start in range(0, len(frontier), _NODES_PER_PASS):
                batch = frontier[start : start + _NODES_PER_PASS]
                cumulative = examples.histograms(
                    sample, _tree_from_nodes(features, nodes), batch
                ).cumsum(axis=3)
                for node_id, left_sums in zip(
                    batch, cumulative.swapaxes(0, 1), strict=True
                ):
                    node_totals, split = self.rule.best_split(left_sums)
                    nodes[node_id] = make_leaf(*node_totals)
                    if split:
                        gain, feature_pos, cut, children = split
                        feature = features[feature_pos]
                        split_fields = feature, edges[feature, cut], len(nodes), gain
                        nodes[node_id] = _Node(*split_fields, 0.0, int(node_totals[0]))
                        nodes += [make_leaf(*child) for child in children]
            child_ids = range(first_child, len(nodes))
            # Nodes too small to split already have their leaf value and need no further pass.
            frontier = [
                n for n in child_ids if nodes[n].rows >= 2 * schedule.min_leaf_rows
            ]
            depth += bool(child_ids)
        return _tree_from_nodes(features, nodes), depth

    def _draw_features(self, round_no: int) -> list[int]:
        """Sample a round's features, with consecutive rounds taking slices of one permutation.

        This prevents stopping early just because a strong feature was never sampled.
        """
        n_features = len(self.binning.cuts)
        count = math.ceil(n_features * self.schedule.feature_share)
        cycle, slice_no = divmod(round_no - 1, math.ceil(n_features / count))
        shuffled = random.Random(f"{self.schedule.seed}:{cycle}").sample(
            range(n_features), n_features
        )
        return sorted(
            shuffled[(slice_no * count + offset) % n_features]
            for offset in range(count)
        )


class _Node(NamedTuple):
    feature: int = LEAF_MARKER
    threshold: float = 0.0
    left: int = 0
    gain: float = 0.0
    value: float = 0.0
    rows: int = 0


def _tree_from_nodes(drawn: Sequence[int], nodes: Sequence[_Node]) -> Tree:
    return Tree(np.array(drawn, int), *map(np.array, zip(*nodes, strict=True)))
