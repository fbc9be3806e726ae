"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006).

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the tokens that follow it. Each table adds one customer to the root (empty context) restaurant,
which all contexts share as their parent. The root's base distribution is uniform over the
vocabulary plus one unknown word. With c customers, t tables, a dot denoting a sum over that index,
and the level's discount d and strength s:

    P(w | u) = (c(u,w) - d t(u,w) + (s + d t(u,.)) P(w | parent of u)) / (s + c(u,.))

Gibbs sweeps resample the two levels alternately, and P is averaged over the sweeps after burn-in.

The model covers every training unigram and bigram, and stays distributed. Bigrams are partitioned
into the *cells* of a square grid, with the row determined by the context and the column by the
word, so a word's statistics are needed in only one row and one column. Frequent words are spread
over all cells to avoid skew. Word statistics are hash-partitioned into vocabulary shards
(*shelves*) and shuffled between the levels as bundles. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starcast.llm.arrays import (
    combine_hashes,
    encode_words,
    offsets_to_row_indices,
    lookup_indices,
    run_starts,
    mix64,
    iter_text_blocks,
)
from starcast.llm.bundles import (
    BUNDLE_SCHEMA,
    Bundle,
    Shard,
    to_record_batch,
    apply_by_shard,
    filter_by_kind,
    serialize_columns,
    run_step,
    partition_into_bundles,
    transform_shards,
)
from starcast.llm.seating import sample_table_counts
from starcast.llm.tables import dedup_by_doc_id, text_or_empty, temporary_storage_scope
from starcast.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    stage,
    stage_with_metrics,
)

_BLOCK_BYTES = 2**23
_SCORE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens", "n_known"], pa.int64())
    | dict.fromkeys(["base_score", "score"], pa.float64())
)


@dataclass(frozen=True)
class LevelParams:
    """Pitman-Yor hyperparameters shared by all restaurants at one level."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def new_table_mass(self, n_tables: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalized probability of a new table, given the current table count."""
        return self.strength + self.discount * n_tables


@dataclass(frozen=True)
class PitmanYorSettings:
    """Model and sampler settings. The last two only limit memory and disk usage.

    ``cell_tokens`` is the target number of tokens per cell. Documents are scored in
    ``scoring_passes`` equal splits, and only one split's shuffle files exist at a time.
    """

    contexts: LevelParams = LevelParams(0.85, 5.0)
    root: LevelParams = LevelParams(0.7, 10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    cell_tokens: int = 2_500_000
    scoring_passes: int = 2


@dataclass(frozen=True)
class _ShardGrid:
    side: int
    frequent: np.ndarray

    def cells(
        self, contexts: np.ndarray, words: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the cell id for each (context, word) pair of dictionary codes."""
        buckets = (hashes % self.side).astype(np.int32)
        buckets[np.isin(hashes, self.frequent)] = -1
        pair_cells = (
            combine_hashes(hashes[contexts], hashes[words]) % self.side**2
        ).astype(np.int32)
        rows, columns = buckets[contexts], buckets[words]
        rows = np.where(rows < 0, pair_cells // self.side, rows)
        return rows * self.side + np.where(columns < 0, pair_cells % self.side, columns)

    def shelves(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the vocabulary shard id for each word hash."""
        return word_hashes % self.side**2


class _Model(NamedTuple):
    cells: DataFrame
    train_tokens: int
    outcomes: int


def score_documents(
    docs: DataFrame, held_out: Column, settings: PitmanYorSettings = PitmanYorSettings()
) -> DataFrame:
    """Train on documents where ``held_out`` is false or null, then score all documents.

    Text is split on ASCII whitespace, with A to Z lowercased. An end-of-text token is appended and
    also serves as the first word's context. A null or empty text contains only that token.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score``, ``score`` and ``perplexity``. ``score`` is the text's log10
    probability under the model, and ``base_score`` is the same under a unigram baseline with
    add-0.5 smoothing. Without training data every token is unknown and both scores are 0. Null and
    duplicate ids are handled as in ``dedup_by_doc_id``. Partitioning does not affect the result.
    """
    texts = dedup_by_doc_id(docs).select(
        col("doc_id").cast("long"),
        text_or_empty(),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    spark = docs.sparkSession
    with temporary_storage_scope(spark):
        grid = _plan_grid(texts, settings)
        model_path = new_scratch_path(spark, "model")
        with scratch_scope(spark):
            fitted = _fit(texts, grid, settings)
            fitted.cells.write.parquet(model_path)
        model = fitted._replace(
            cells=spark.read.schema(BUNDLE_SCHEMA).parquet(model_path)
        )
        split_id = pmod(xxhash64("doc_id"), lit(settings.scoring_passes))
        split_scores = [
            stage(_score(texts.filter(split_id == pass_idx), model, grid, settings))
            for pass_idx in range(settings.scoring_passes)
        ]
        scores = texts.drop("text").join(
            reduce(DataFrame.union, split_scores), "doc_id"
        )
        result = scores.select(
            *("doc_id", "held_out", "n_tokens", "n_known"),
            lit(model.train_tokens).cast("long").alias("train_tokens"),
            *("base_score", "score"),
            expr("pow(10, -score / n_tokens) AS perplexity"),
        )
        return stage(result, scoped=False)


def _tokenize_block(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each token's row index, context code and word code, plus the hash of each code."""
    codes, offsets, hashes = encode_words(block["text"])
    words = np.insert(codes, offsets[1:], len(hashes))
    rows = offsets_to_row_indices(offsets + np.arange(len(offsets)))
    return rows, np.roll(words, 1), words, np.append(hashes, np.uint64(0))


def _plan_grid(texts: DataFrame, settings: PitmanYorSettings) -> _ShardGrid:
    """Size the grid and find hot keys: words that would fill at least 1/16 of a grid row."""

    def count_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            _, _, words, hashes = _tokenize_block(block)
            counts = np.bincount(words)
            is_hot = counts * 20_000 >= len(words)
            keys = pa.array([*hashes[is_hot].view(np.int64).tolist(), None], pa.int64())
            yield pa.record_batch(
                {"word": keys, "n": [*counts[is_hot], counts[~is_hot].sum()]}
            )

    block_counts = texts.select("text").mapInArrow(
        count_frequent_words, "word long, n long"
    )
    counts, metrics = stage_with_metrics(
        block_counts.groupBy("word").agg(F.sum("n").alias("n")), tokens=F.sum("n")
    )
    n_tokens = metrics["tokens"] or 0
    side = math.isqrt(n_tokens // settings.cell_tokens) + 1
    frequent = counts.dropna().filter(col("n") >= n_tokens / (16 * side)).toArrow()
    return _ShardGrid(side, frequent["word"].to_numpy().view(np.uint64))


def _fit(texts: DataFrame, grid: _ShardGrid, settings: PitmanYorSettings) -> _Model:
    """Count bigrams, Gibbs sample from one table per dish, and keep the samples after burn-in."""
    pairs = texts.mapInArrow(partial(_count_block_pairs, grid), BUNDLE_SCHEMA)
    cells, _ = run_step(partial(_count_pairs, grid), pairs)
    vocab_shards, corpus_totals = run_step(
        _count_words, filter_by_kind(cells, "tally"), totals=["tokens", "words"]
    )
    n_tokens = int(corpus_totals["tokens"] or 0)
    outcomes = int(corpus_totals["words"] or 0) + 1
    repeated_pairs = stage(filter_by_kind(cells, "repeated"))
    vocabulary = filter_by_kind(vocab_shards, "vocabulary")

    rng = np.random.default_rng(settings.seed)
    root = settings.root
    seating, root_tables = cells, outcomes - 1
    seatings, states, roots = [], [], []
    for sweep in range(settings.burn_in + settings.samples + 1):
        weight = root.discount * rng.gamma(
            root.new_table_mass(root_tables) / root.discount
        )
        root_bundles, totals = run_step(
            partial(_resample_root, settings, sweep, weight / outcomes),
            *(vocabulary, filter_by_kind(seating, "further_tables")),
            totals=["customers", "tables", "mass"],
        )
        root_tables = totals["tables"] or 0
        if sweep > settings.burn_in:
            seatings.append(filter_by_kind(seating, "seating"))
            states.append(filter_by_kind(root_bundles, "state"))
            roots.append((totals["customers"] or 0, root_tables))
        if len(roots) < settings.samples:
            residual_mass = rng.gamma(root.new_table_mass(root_tables))
            masses = residual_mass / outcomes, residual_mass + (totals["mass"] or 0)
            resample = partial(_resample_contexts, settings, grid, sweep, *masses)
            seating, _ = run_step(
                resample, repeated_pairs, filter_by_kind(root_bundles, "draws")
            )

    emit_stats = partial(_emit_word_stats, settings, np.array(roots), outcomes)
    word_stats, _ = run_step(
        emit_stats, vocabulary, filter_by_kind(cells, "tally"), *states
    )
    return _Model(
        reduce(DataFrame.union, [word_stats, repeated_pairs, *seatings]),
        n_tokens,
        outcomes,
    )


def _count_block_pairs(
    grid: _ShardGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each block's bigrams, separately for training and held-out texts."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        rows, contexts, words, hashes = _tokenize_block(block)
        is_train = ~block["held_out"].to_numpy(zero_copy_only=False)[rows]
        keys = (contexts.astype(np.int64) << 31 | words) << 1 | is_train
        keys, counts = np.unique(keys, return_counts=True)
        contexts = keys >> 32
        words = keys >> 1 & 2**31 - 1
        columns = (
            hashes[contexts],
            hashes[words],
            (keys & 1).astype(bool),
            _downcast_counts(counts),
        )
        yield to_record_batch(
            partition_into_bundles(
                "pairs", grid.cells(contexts, words, hashes), *columns
            )
        )


def _count_pairs(grid: _ShardGrid, cell: Shard) -> Iterator[Bundle]:
    """Count a cell's words and keep its training bigrams that occur more than once in the corpus.

    Other bigrams need not be stored, because their counts can be inferred at scoring time: one
    customer at one table if the bigram is in a training text, and zero otherwise.
    """
    contexts, words, is_train, counts = cell.all("pairs")
    pair_codes, unique_pairs = _factorize(combine_hashes(contexts, words))
    unique_idx = np.empty(len(unique_pairs), np.int64)
    unique_idx[pair_codes] = np.arange(len(pair_codes))
    contexts = contexts[unique_idx]
    words = words[unique_idx]
    customers = np.bincount(pair_codes, counts * is_train)
    occurrences = np.bincount(pair_codes, counts)

    vocab, *tables = _aggregate_by_word(contexts, words, customers > 0)
    token_counts = _downcast_counts(
        np.bincount(lookup_indices(words, vocab), customers, len(vocab))
    )
    yield from partition_into_bundles(
        "tally", grid.shelves(vocab), vocab, token_counts, *tables, tag=cell.number
    )

    repeated_idx = np.flatnonzero((customers > 0) & (occurrences > 1))
    repeated_idx = repeated_idx[np.argsort(contexts[repeated_idx])]
    pairs = (
        contexts[repeated_idx],
        words[repeated_idx],
        _downcast_counts(customers[repeated_idx]),
    )
    yield Bundle(
        "repeated",
        cell.number,
        total=occurrences.sum(),
        payload=serialize_columns(*pairs),
    )
    yield from _emit_table_counts(grid, cell, pairs, np.ones(len(repeated_idx)))


def _count_words(shelf: Shard) -> Iterator[Bundle]:
    """Sum each word's token count and its distinct bigram counts as context and as target."""
    vocab, *partial_counts = shelf.all("tally")
    vocab, word_codes = np.unique(vocab, return_inverse=True)
    token_counts, *pair_counts = (
        _downcast_counts(np.bincount(word_codes, column)) for column in partial_counts
    )
    yield Bundle(
        "vocabulary",
        shelf.number,
        payload=serialize_columns(vocab, token_counts, *pair_counts),
    )
    yield Bundle("tokens", shelf.number, total=float(token_counts.sum()))
    yield Bundle("words", shelf.number, total=float(np.count_nonzero(token_counts)))


def _resample_root(
    settings: PitmanYorSettings, sweep: int, weight: float, shelf: Shard
) -> Iterator[Bundle]:
    """Resample root table counts, then draw each context's gamma variable and each word's mass."""
    vocab, _, *pair_counts = shelf.all("vocabulary")
    context_tables, customers = (column.astype(np.int64) for column in pair_counts)
    cell_lookups = []
    for cell, (words, extra_as_context, extra_as_target) in shelf.each(
        "further_tables"
    ):
        indices = np.searchsorted(vocab, words)
        context_tables[indices] += extra_as_context
        customers[indices] += extra_as_target
        cell_lookups.append((cell, indices))

    root = settings.root
    context_params = settings.contexts
    seeds = _derive_seeds(settings, sweep, vocab)
    tables = sample_table_counts(
        customers, np.full(len(vocab), weight), root.discount, seeds
    )
    state = map(_downcast_counts, (context_tables, customers, tables))
    yield Bundle("state", shelf.number, sweep, payload=serialize_columns(*state))

    rng = np.random.default_rng([settings.seed, sweep, shelf.number])
    gammas = rng.gamma(
        context_params.new_table_mass(context_tables) / context_params.discount
    )
    masses = rng.gamma(customers - root.discount * tables)
    for cell, indices in cell_lookups:
        draws = gammas[indices].astype(np.float32), masses[indices].astype(np.float32)
        yield Bundle("draws", cell, payload=serialize_columns(vocab[indices], *draws))
    for kind, column in {
        "customers": customers,
        "tables": tables,
        "mass": masses,
    }.items():
        yield Bundle(kind, shelf.number, total=float(column.sum()))


def _resample_contexts(
    settings: PitmanYorSettings,
    grid: _ShardGrid,
    sweep: int,
    base_mass: float,
    total_mass: float,
    cell: Shard,
) -> Iterator[Bundle]:
    """Resample a cell's table counts given the root's draws. Residual root mass is split evenly."""
    contexts, words, customers = cell.all("repeated")
    tables = np.ones(len(customers), np.int64)
    to_sample = customers > 1
    if to_sample.any():
        vocab, gammas, masses = cell.all("draws")
        root_probs = (
            masses[lookup_indices(words[to_sample], vocab)].astype(float) + base_mass
        ) / total_mass
        discount = settings.contexts.discount
        weights = (
            discount * gammas[lookup_indices(contexts[to_sample], vocab)] * root_probs
        )
        seeds = _derive_seeds(
            settings, sweep, combine_hashes(contexts[to_sample], words[to_sample])
        )
        tables[to_sample] = sample_table_counts(
            customers[to_sample].astype(np.int64), weights, discount, seeds
        )
    yield Bundle(
        "seating",
        cell.number,
        sweep,
        payload=serialize_columns(_downcast_counts(tables)),
    )
    yield from _emit_table_counts(grid, cell, (contexts, words, customers), tables)


def _emit_table_counts(
    grid: _ShardGrid, cell: Shard, pairs: Sequence[np.ndarray], tables: np.ndarray
) -> Iterator[Bundle]:
    """Emit per-word table counts to the vocabulary shards, excluding each bigram's first table."""
    contexts, words, customers = pairs
    is_sampled = customers > 1
    vocab, *extra_tables = _aggregate_by_word(
        contexts[is_sampled], words[is_sampled], tables[is_sampled] - 1
    )
    return partition_into_bundles(
        "further_tables", grid.shelves(vocab), vocab, *extra_tables, tag=cell.number
    )


def _emit_word_stats(
    settings: PitmanYorSettings, roots: np.ndarray, outcomes: int, shelf: Shard
) -> Iterator[Bundle]:
    """Emit each cell's word counts, with per-sample new-table masses and root probabilities."""
    vocab, token_counts, _, _ = shelf.all("vocabulary")
    context_tables, customers, tables = (
        column.reshape(-1, len(vocab)).T for column in shelf.all("state")
    )
    root, (total_customers, total_tables) = settings.root, roots.T
    root_probs = (
        customers
        - root.discount * tables
        + root.new_table_mass(total_tables) / outcomes
    )
    root_probs = (root_probs / (root.strength + total_customers)).astype(np.float32)
    masses = settings.contexts.new_table_mass(context_tables).astype(np.float32)
    for cell, (words, *_) in shelf.each("tally"):
        indices = np.searchsorted(vocab, words)
        payload = serialize_columns(
            words, token_counts[indices], masses[indices], root_probs[indices]
        )
        yield Bundle("words", cell, payload=payload)


def _score(
    texts: DataFrame, model: _Model, grid: _ShardGrid, settings: PitmanYorSettings
) -> DataFrame:
    """Shuffle each token to its bigram's cell for scoring, then aggregate by source block.

    Very frequent bigrams cause skew, so oversized cells are replicated and their tokens are salted
    across the replicas.
    """
    replication_factor = greatest(
        floor(col("total") / settings.cell_tokens), lit(1)
    ).alias("copies")
    copies_by_cell = (
        filter_by_kind(model.cells, "repeated")
        .select("shard", replication_factor)
        .toArrow()
    )
    copies = np.ones(grid.side**2, np.int64)
    copies[copies_by_cell["shard"].to_numpy()] = copies_by_cell["copies"].to_numpy()
    skew_entries = [
        lit(int(n)) for cell in np.flatnonzero(copies > 1) for n in (cell, copies[cell])
    ]
    n_copies = coalesce(
        create_map(*skew_entries).cast("map<long, int>")[col("shard")], lit(1)
    )
    replicated = model.cells.withColumn("copy", explode(sequence(lit(0), n_copies - 1)))
    cells = replicated.withColumn("shard", expr(f"shard + copy * {len(copies)}L")).drop(
        "copy"
    )

    tokens = texts.mapInArrow(partial(_route_block_tokens, grid, copies), BUNDLE_SCHEMA)
    base_total = model.train_tokens + 0.5 * model.outcomes
    cell_scores = transform_shards(
        partial(_score_cell, settings, base_total), cells, tokens
    )
    block_scores = apply_by_shard([cell_scores], _aggregate_block_scores, _SCORE_SCHEMA)
    # A retried task may use different block boundaries, splitting a document's scores across blocks.
    return block_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in block_scores.columns[1:])
    )


def _route_block_tokens(
    grid: _ShardGrid, copies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        rows, contexts, words, hashes = _tokenize_block(block)
        doc_ids = block["doc_id"].to_numpy()
        is_train = ~block["held_out"].to_numpy(zero_copy_only=False)
        cells = grid.cells(contexts, words, hashes)
        salts = (mix64(doc_ids.view(np.uint64)) >> 1).astype(np.int64)
        shards = cells + salts[rows] % copies[cells] * len(copies)
        columns = doc_ids[rows], is_train[rows], hashes[contexts], hashes[words]
        yield to_record_batch(
            partition_into_bundles("tokens", shards, *columns, tag=int(salts[0]))
        )


def _score_cell(
    settings: PitmanYorSettings, base_total: float, cell: Shard
) -> Iterator[Bundle]:
    """Score a cell's tokens and emit per-document partial sums, keyed by source block."""
    if not (token_bundles := list(cell.each("tokens"))):
        return
    block_ids = np.concatenate(
        [np.full(len(columns[0]), block) for block, columns in token_bundles]
    )
    doc_ids, is_train, contexts, words = map(
        np.concatenate, zip(*(columns for _, columns in token_bundles))
    )
    token_bundles.clear()
    context_params = settings.contexts
    *pair_columns, customers = cell.all("repeated")
    tables = np.mean([tables for _, (tables,) in cell.each("seating")], axis=0)
    pair_idx = lookup_indices(
        combine_hashes(contexts, words), combine_hashes(*pair_columns)
    )
    discounted_counts = is_train * (1 - context_params.discount)
    discounted_counts[pair_idx >= 0] = (customers - context_params.discount * tables)[
        pair_idx[pair_idx >= 0]
    ]

    vocab, counts, masses, root_probs = cell.all("words")
    contexts = lookup_indices(contexts, vocab)
    words = lookup_indices(words, vocab)
    backoff_mass = (
        np.einsum("ts,ts->t", masses[contexts], root_probs[words]) / settings.samples
    )
    probabilities = (discounted_counts + backoff_mass) / (
        context_params.strength + counts.astype(float)
    )[contexts]
    base_scores = np.log10((counts.astype(float) + 0.5) / base_total)[words]

    doc_starts = run_starts(doc_ids)
    terms = (
        np.ones(len(doc_ids)),
        (counts[words] > 0).astype(int),
        base_scores,
        np.log10(probabilities),
    )
    n_tokens, n_known, *scores = (np.add.reduceat(term, doc_starts) for term in terms)
    sums = _downcast_counts(n_tokens), _downcast_counts(n_known), *scores
    yield from partition_into_bundles(
        "sums", block_ids[doc_starts], doc_ids[doc_starts], *sums
    )


def _aggregate_block_scores(block: Shard) -> pa.Table:
    doc_ids, *sums = block.all("sums")
    doc_codes, doc_ids = _factorize(doc_ids)
    return pa.table(
        [doc_ids, *(np.bincount(doc_codes, column) for column in sums)],
        schema=_SCORE_SCHEMA,
    )


def _aggregate_by_word(
    contexts: np.ndarray, words: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    """Return the bigrams' distinct words, with ``values`` summed by context and by target word."""
    codes, vocab = _factorize(np.concatenate([contexts, words]))
    sums = (np.bincount(side, values, len(vocab)) for side in np.split(codes, 2))
    return [vocab, *map(_downcast_counts, sums)]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning the codes and the unique keys."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest signed integer type that holds them."""
    return counts.astype(np.min_scalar_type(-int(counts.max(initial=0)) - 1))


def _derive_seeds(
    settings: PitmanYorSettings, sweep: int, keys: np.ndarray
) -> np.ndarray:
    return combine_hashes(combine_hashes(keys, settings.seed), sweep)
