"""Test near-duplicate groups against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations
from unittest.mock import patch

from starcast.llm import minhash, queries, queries_sql
from starcast.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    generate_words,
    generate_text,
    split_on_whitespace,
    make_rows_with_bad_ids,
    with_conflicting_columns,
)


def brute_force_groups(texts, settings):
    width, shingle_sets, group_ids = settings.shingle_words, [], list(range(len(texts)))
    for words in map(split_on_whitespace, texts):
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= settings.min_percent * len(a | b):
            low, high = sorted([group_ids[i], group_ids[j]])
            group_ids = [low if group == high else group for group in group_ids]
    return [
        (n, len(shingle_sets[n]), group, n == group)
        for n, group in enumerate(group_ids)
    ]


def test_finds_all_near_threshold_matches_in_large_buckets(documents):
    rng = random.Random(0)
    variants = [generate_words(0, 70)]
    for variant_id in range(150):
        variant = rng.choice(variants[:1] + variants[-3:])[:]
        for edit in range(rng.randint(1, 3)):
            variant[rng.randrange(70)] = f"new{variant_id}-{edit}"
        variants.append(variant)
    texts = [" ".join(words) for words in rng.sample(variants[1:], 150)]
    settings = MinHashSettings(shingle_words=3, min_percent=85)
    expected = brute_force_groups(texts, settings)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 120
    with patch.object(minhash, "_TILE_ROWS", 16):
        assert_rows(near_duplicate_groups(documents(texts), settings), expected)


def test_handles_edge_case_rows_and_pair_at_exact_threshold(documents):
    long_text = generate_text(1, 200_000)
    texts = [
        generate_text(2, 14),
        generate_text(2, 12),
        generate_text(3, 14),
        generate_text(3, 11),
        long_text,
        f"x {long_text}",
    ]
    texts += [
        "ONE",
        "two words",
        "words two",
        "é",
        "É",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force_groups(texts, MinHashSettings())
    assert [row[2] for row in expected[:6]] == [0, 0, 2, 3, 4, 4]
    docs = with_conflicting_columns(
        documents(make_rows_with_bad_ids(texts)), "kept", "signature"
    )
    assert_rows(near_duplicate_groups(docs), expected)
    deduplicated = drop_near_duplicates(docs.filter("doc_id < 4"))
    assert_rows(
        deduplicated.select("doc_id", "kept"), [(0, "junk"), (2, "junk"), (3, "junk")]
    )


def test_handles_empty_input(documents):
    assert_rows(near_duplicate_groups(documents([])), [])


def test_matches_reference_sql_on_sample_data(spark, medium_tables):
    result = queries.near_duplicate_components(spark, medium_tables)
    assert_matches_corpus_sql(
        result, queries_sql.NEAR_DUPLICATE_COMPONENTS, medium_tables
    )
