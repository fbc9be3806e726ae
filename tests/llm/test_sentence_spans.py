"""Test passage deduplication against a brute-force reference that tracks every span seen."""

import random

from starcast.llm import queries
from starcast.llm.sentence_spans import SpanSize, dedup_spans, split_sentences
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_rows_with_bad_ids,
    with_conflicting_columns,
)


def brute_force_deduplicate(texts, span_size=SpanSize()):
    seen = set()
    for doc_id, text in enumerate(texts):
        sentences, duplicate_indices = split_sentences(text or ""), set()
        for first in range(len(sentences)):
            words = ()
            for last in range(first, len(sentences)):
                words += tuple(sentences[last].split())
                meets_min_size = (
                    last - first + 1 >= span_size.sentences
                    and len(words) >= span_size.min_words
                )
                if meets_min_size or len(words) >= span_size.ample_words:
                    duplicate_indices.update(
                        range(first, last + 1) if words in seen else ()
                    )
                    seen.add(words)
                    break
        deduplicated = "".join(
            sentence
            for n, sentence in enumerate(sentences)
            if n not in duplicate_indices
        )
        yield doc_id, text and deduplicated, len(text or "") - len(deduplicated)


def test_sentence_splitting_is_lossless():
    expected = ['"Go on!" ', "Pi is 3.14, e.g.so...  ", "Title\n\n", "山。", "川"]
    assert split_sentences("".join(expected)) == expected


def test_keeps_first_occurrence_and_short_repeated_phrases(documents):
    passage = "".join(f"{generate_text(n, 9)}. " for n in range(4))
    phrase = "Yes. No. Maybe. "
    texts = [
        f"{phrase}Mine. {passage}",
        f"Ours. {passage.replace(' ', '  ')}End.",
        f"{phrase}Theirs.",
    ]
    end = len(texts[1]) - len("End.")
    expected = [
        (0, texts[0], 0, []),
        (1, "Ours. End.", end - 6, [(6, end)]),
        (2, texts[2], 0, []),
    ]
    assert_rows(dedup_spans(documents(texts)), expected)


def test_handles_overlapping_duplicates_and_edge_case_rows(documents):
    rng = random.Random(0)
    sentence_pool = [
        generate_text(n, rng.choice([2, 8, 12, 35])) + rng.choice([". ", "?\n", "\n"])
        for n in range(6)
    ]
    texts = [
        "".join(rng.choices(sentence_pool, k=count)) for count in [*range(20), 20_000]
    ]
    texts += [generate_text(9, 100_000)] * 2 + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(
        documents(make_rows_with_bad_ids(texts)), "removed_chars", "start", "cuts"
    )
    result = dedup_spans(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    assert_rows(
        result.select("doc_id", "text", "removed_chars"), brute_force_deduplicate(texts)
    )


def test_handles_empty_input(documents):
    assert_rows(dedup_spans(documents([])), [])


def test_matches_brute_force_on_sample_data(spark, small_tables, sample_texts):
    result = queries.deduplicated_passages(spark, small_tables)
    assert_rows(result.drop("removed_spans"), brute_force_deduplicate(sample_texts))
