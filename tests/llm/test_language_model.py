"""Test the Pitman-Yor sampler against exact distributions and its scores against token counts."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import chain, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starcast.llm import queries
from starcast.llm.arrays import mix64
from starcast.llm.pitman_yor import LevelParams, PitmanYorSettings, score_documents
from starcast.llm.seating import sample_table_counts, log_stirling
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    split_on_whitespace,
    make_rows_with_bad_ids,
    with_conflicting_columns,
)

FAST_SETTINGS = PitmanYorSettings(burn_in=0, samples=2, scoring_passes=1)
END_TOKEN = " "


def tokenize(text):
    return [*split_on_whitespace(text), END_TOKEN]


def test_stirling_numbers_equal_sum_of_seating_weights():
    seatings = [([1], 1.0)]
    for _ in range(5):
        seatings = [
            (
                [*sizes[:k], size + 1, *sizes[k + 1 :]],
                weight * (size - 0.6 if size else 1),
            )
            for sizes, weight in seatings
            for k, size in enumerate([*sizes, 0])
        ]
    totals = [
        sum(weight for sizes, weight in seatings if len(sizes) == t) for t in range(7)
    ]
    assert np.exp(log_stirling(0.6, 6)[6]) == pytest.approx(totals)


@pytest.mark.parametrize(
    ("customers", "weight"),
    [(2, 0.1), (40, 3), (256, 90), (1500, 0.5), (1500, 30), (1500, 900)],
)
def test_sampled_table_counts_match_exact_distribution(customers, weight):
    log_weights = log_stirling(0.8, customers)[customers] + np.arange(
        customers + 1
    ) * math.log(weight)
    cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
    seeds = mix64(np.arange(20_000, dtype=np.uint64))
    samples = sample_table_counts(
        np.full(len(seeds), customers), np.full(len(seeds), weight), 0.8, seeds
    )
    empirical_cdf = np.bincount(samples, minlength=customers + 1).cumsum() / len(seeds)
    assert (
        np.abs(empirical_cdf - cumulative_weights / cumulative_weights[-1]).max() < 0.03
    )


def test_counts_and_base_scores_for_edge_case_rows(documents):
    texts = [
        "a b A b " * 100_000,
        generate_text(1, 50),
        generate_text(1, 60),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(make_rows_with_bad_ids(texts)), "held_out", "score", "shard"
    )
    scores = score_documents(docs, expr("nullif(doc_id, 5) % 3 = 2"), FAST_SETTINGS)
    held_out = [n % 3 == 2 and n != 5 for n in range(len(texts))]
    counts = Counter(
        t
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for t in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
            base_score,
        )

    assert_rows(
        scores.drop("score", "perplexity"),
        [build_expected_row(n, tokenize(t)) for n, t in enumerate(texts)],
    )
    assert all(
        -math.inf < row.score < 0 and row.perplexity > 1 for row in scores.collect()
    )


def test_scores_match_closed_form_when_seating_is_unique(documents):
    settings = replace(
        FAST_SETTINGS, contexts=LevelParams(0.5, 1.0), root=LevelParams(0.25, 2.0)
    )
    scores = score_documents(documents(["a b", "b z"]), col("doc_id") == 1, settings)
    oov_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    unigram_prob = (1 - 0.25) / (2 + 3) + oov_prob
    backoff = (1 + 0.5) / (1 + 1)
    bigram_prob = (1 - 0.5) / (1 + 1) + backoff * unigram_prob
    expected = (
        bigram_prob**3,
        backoff * unigram_prob * backoff * oov_prob * unigram_prob,
    )
    assert [10 ** row[-2] for row in collect_sorted_rows(scores)] == pytest.approx(
        expected, rel=1e-6
    )


def score_with_sequential_gibbs(texts, settings, sweeps=40):
    """Score each text with a reference Gibbs sampler that resamples one token at a time."""
    rng = random.Random(0)
    seatings = defaultdict(lambda: defaultdict(list))
    bigrams = [list(pairwise([END_TOKEN, *tokenize(text)])) for text in texts]
    vocab_size = len({word for doc_bigrams in bigrams for _, word in doc_bigrams}) + 1

    def compute_table_weights(context, word):
        level = settings.contexts if context else settings.root
        tables_by_word = seatings[context]
        parent_prob = compute_probability(None, word) if context else 1 / vocab_size
        new_table_weight = (
            level.new_table_mass(sum(map(len, tables_by_word.values()))) * parent_prob
        )
        total = level.strength + sum(map(sum, tables_by_word.values()))
        return [
            x / total
            for x in (
                *(size - level.discount for size in tables_by_word[word]),
                new_table_weight,
            )
        ]

    def compute_probability(context, word):
        return sum(compute_table_weights(context, word))

    def update_seating(context, word, delta):
        sizes = seatings[context][word]
        weights = compute_table_weights(context, word) if delta > 0 else [*sizes, 0]
        num_tables = len(sizes)
        sizes.append(0)
        sizes[rng.choices(range(len(sizes)), weights)[0]] += delta
        sizes[:] = filter(None, sizes)
        if context and len(sizes) != num_tables:
            update_seating(None, word, delta)

    prob_sums = Counter()
    for sweep in range(sweeps):
        for bigram in chain(*bigrams):
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*bigram, delta)
        if sweep >= sweeps // 2:
            prob_sums.update(
                {
                    bigram: compute_probability(*bigram)
                    for bigram in set(chain(*bigrams))
                }
            )
    return [
        sum(math.log10(prob_sums[bigram] / (sweeps // 2)) for bigram in doc_bigrams)
        for doc_bigrams in bigrams
    ]


def test_grid_sampler_with_skewed_bigram_matches_sequential_gibbs_for_any_partitioning(
    documents,
):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(40)]
    texts = [
        " ".join(rng.choices(words, range(40, 0, -1), k=90)) + " a b" * 25
        for _ in range(12)
    ]
    settings = PitmanYorSettings(burn_in=3, samples=4, cell_tokens=150)
    rows = collect_sorted_rows(score_documents(documents(texts), lit(False), settings))
    assert [row[-2] for row in rows] == pytest.approx(
        score_with_sequential_gibbs(texts, settings), rel=0.01
    )
    assert_rows(
        score_documents(documents(texts).repartition(5), lit(False), settings), rows
    )


def test_context_improves_scores_on_held_out_sample_documents(spark, medium_tables):
    scores = queries.language_model_scores(spark, medium_tables).filter("held_out")
    num_docs, base_score, score = scores.agg(
        count("*"), F.sum("base_score"), F.sum("score")
    ).first()
    assert 150 < num_docs < 250 and score > 0.97 * base_score


def test_handles_empty_input_and_empty_training_set(documents):
    settings = replace(FAST_SETTINGS, samples=1)
    assert_rows(score_documents(documents([]), lit(False), settings), [])
    untrained_scores = score_documents(documents(["a a"]), lit(True), settings)
    assert_rows(untrained_scores, [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)])
