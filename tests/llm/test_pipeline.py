"""Test that each corpus pipeline stage removes exactly the documents it targets."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starcast.llm.queries import PIECE_TOKENIZER
from starcast.llm.tables import SCHEMAS, read_table, tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)
CLEAN, NULL, EMPTY, LONG, JUNK, COPY, NEAR_COPY, QUOTATION = range(8)


@pytest.fixture(scope="module")
def planted(spark, table, small_tables):
    """Return sample documents with injected spam, duplicates and benchmark contamination."""
    docs, labels, benchmark = (
        read_table(spark, small_tables, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_docs = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "n_chars > 1500"
    )
    clean_text, *other_texts = sorted({row.text for row in high_quality_docs.collect()})
    texts = {
        CLEAN: clean_text,
        NULL: None,
        EMPTY: "",
        LONG: " ".join(other_texts[5:]).replace("\n", " ") * 10,
        JUNK: "buy$$$ now### cheap%%% " * 60,
        COPY: clean_text,
        NEAR_COPY: clean_text.replace("\n", " ") + " the end",
        QUOTATION: benchmark.first().text,
    }
    rows = [*texts.items(), (CLEAN, clean_text), (None, clean_text)]
    document_rows = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in rows
    ]
    return with_conflicting_columns(
        table(document_rows, SCHEMAS["documents"]), "score", "n_removed", "kept", "ids"
    )


@pytest.mark.parametrize(
    ("name", "removed", "undecided"),
    [
        ("quality_classifier", {JUNK}, {NULL, EMPTY}),
        ("line_dedup", {COPY}, set()),
        ("minhash_near_dedup", {COPY, NEAR_COPY}, set()),
        ("benchmark_decontamination", {QUOTATION}, set()),
        ("sentencepiece_encoding", set(), set()),
    ],
)
def test_stage_removes_only_targeted_rows_and_handles_empty_input(
    spark, small_tables, planted, name, removed, undecided
):
    result = STAGES[name](spark, planted, small_tables)
    retained_ids = {row.doc_id for row in result.collect()}
    assert set(range(8)) - retained_ids - undecided == removed
    if name != "sentencepiece_encoding":
        assert result.dtypes == read_table(spark, small_tables, "documents").dtypes
    assert (
        collect_sorted_rows(STAGES[name](spark, planted.limit(0), small_tables)) == []
    )


def test_pipeline_end_to_end(spark, small_tables, sample_texts):
    reference_tokenizer = SentencePieceProcessor(
        tokenizer_path(PIECE_TOKENIZER), add_bos=True, add_eos=True
    )
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert 0.6 * len(sample_texts) < len(rows) < 0.9 * len(sample_texts)
    lines = [line for row in rows for line in row.text.split("\n")]
    assert len(lines) == len(set(lines))
    for row in rows:
        assert row.ids == reference_tokenizer.encode(row.text)
        assert set(row.text.split("\n")) <= set(sample_texts[row.doc_id].split("\n"))
