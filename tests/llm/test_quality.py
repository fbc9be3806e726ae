"""Test the quality network's chunking, gradients and accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.quality import (
    FILTER_BYTES,
    QualityNetwork,
    TrainingSettings,
    chunk_texts,
    fit_quality,
    score_quality,
)
from starcast.llm.tables import read_table
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_rows_with_bad_ids,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = TrainingSettings(max_documents=30, steps=40, batch_chunks=32)


def extract_windows(symbols):
    return {
        tuple(symbols[i : i + FILTER_BYTES])
        for i in range(len(symbols) - FILTER_BYTES + 1)
    }


@pytest.mark.parametrize("length", [128, 129, 248, 249, 5000])
def test_chunks_cover_all_filter_windows_without_crossing_documents(length):
    text = generate_text(0, 1000)[:length]
    chunks, offsets = chunk_texts(pa.array(["BEFORE", text, "AFTER"]))
    chunk_windows = set().union(
        *map(extract_windows, chunks[offsets[1] : offsets[2]].tolist())
    )
    assert chunk_windows == extract_windows(text.encode())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0])
    shapes = (FILTER_BYTES, 257, 3), (3, 4), 4, 4, 1
    network = QualityNetwork(*(rng.normal(0, 0.4, shape) for shape in shapes))
    texts = pa.array([generate_text(1, 60), generate_text(2, 30)])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for name, gradient in network.gradients(*chunk_texts(texts), labels).items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        vars(network)[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, medium_tables):
    scores = queries.quality_scores(spark, medium_tables).filter("held_out")
    labelled = scores.join(read_table(spark, medium_tables, "labels"), "doc_id")
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        labelled.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.25 and true_positive_rate > 0.97


def test_handles_edge_case_rows_and_labels_for_any_partitioning(documents, table):
    texts = [
        generate_text(n, 40) if n % 2 else "$$$ ### " * (20 + n) for n in range(40)
    ]
    texts += [
        generate_text(0, 200_000),
        generate_text(0, 1000) + " $$$ ###" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = make_rows_with_bad_ids(texts)
    docs = with_conflicting_columns(documents(rows), "score", "label", "quality")
    labels = table(
        [*((n, n % 2) for n in range(40)), (1, 1), (3, None), (None, 0), (999, 7)],
        LABEL_SCHEMA,
    )
    network = fit_quality(docs, labels, FAST_TRAINING)
    assert (
        fit_quality(docs.repartition(3), labels, FAST_TRAINING).filters
        == network.filters
    ).all()
    scored_rows = collect_sorted_rows(
        score_quality(docs, network).select("doc_id", "score")
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[40] > 0.5 > scores[41] and scores[42] == scores[43]


def test_handles_empty_input(documents, table):
    network = fit_quality(documents([]), table([], LABEL_SCHEMA))
    assert_rows(score_quality(documents([]), network), [])
    assert_rows(score_quality(documents(["a"]), network), [(0, "a", 0.5)])
