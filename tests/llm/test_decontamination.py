"""Test benchmark decontamination against a brute-force sliding-window n-gram search."""

import re

import pytest

from starcast.llm import queries, queries_sql
from starcast.llm.decontamination import (
    remove_contaminated_words,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_rows, capture_executed_plans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    lower_ascii,
    generate_text,
    make_rows_with_bad_ids,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark items.
BENCHMARK = [
    (9, generate_text(0, 20)),
    (10, generate_text(0, 13)),
    (10, "École"),
    (2, "two, WORDS"),
    (2, "two, WORDS"),
    (None, "they ll"),
    (3, None),
    (4, "?!"),
]


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_report(doc_id, text):
    words = extract_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in BENCHMARK:
        item = extract_words(item)
        n = min(len(item), 13)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if n}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams
        ):
            hits.update(range(start, start + n))
            matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        sorted(hits),
        sorted_ids,
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_handles_edge_cases_with_and_without_broadcast(
    documents, table, broadcast_bytes
):
    leaked = generate_text(0, 15).upper().replace(" ", " -\n")
    texts = [
        f"{generate_text(1, 100_000)} {leaked}",
        generate_text(0, 12),
        f"{leaked} {leaked}",
        "two",
        "école",
    ]
    texts += [
        f"{generate_text(2, count)} two words" for count in (38, 39)
    ] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(
        documents(make_rows_with_bad_ids(texts)), "words", "start", "contaminated"
    )
    benchmark_df = with_conflicting_columns(
        table(BENCHMARK, ITEM_SCHEMA), "doc_id", "gram"
    )
    report_df = find_contamination(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert_rows(report_df, [brute_force_report(*row) for row in enumerate(texts)])


def test_removes_contaminated_documents_or_only_matched_words(documents, table):
    clean_text = generate_text(3, 60)
    docs_df = with_conflicting_columns(
        documents(["(A: two - Words! b.)", f"{clean_text} École", None]), "hit_words"
    )
    report_df = find_contamination(docs_df, table(BENCHMARK, ITEM_SCHEMA))
    assert_rows(drop_contaminated(docs_df, report_df).select("doc_id"), [(1,), (2,)])
    cleaned_df = remove_contaminated_words(docs_df, report_df)
    assert cleaned_df.columns == docs_df.columns
    assert_rows(cleaned_df.select("text"), [("(A: b.)",), (f"{clean_text} ",), (None,)])


def test_handles_empty_inputs(documents, table):
    assert_rows(find_contamination(documents([]), table(BENCHMARK, ITEM_SCHEMA)), [])
    assert_rows(
        find_contamination(documents(["a b"]), table([], ITEM_SCHEMA)),
        [(0, 2, [], [], False)],
    )


def test_sample_matches_reference_sql_without_python_udfs(spark, medium_tables):
    with capture_executed_plans() as plans:
        result_df = queries.benchmark_contamination(spark, medium_tables)
        assert_matches_corpus_sql(
            result_df, queries_sql.BENCHMARK_CONTAMINATION, medium_tables
        )
    assert "BroadcastHashJoin" in plans[-1]
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "Pandas", "RDD")
    )
