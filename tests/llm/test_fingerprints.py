"""Test prefix hashes against direct string comparison."""

from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.fingerprints import (
    PrefixHashes,
    common_extension,
    compare_texts,
    fingerprint,
)
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    fast_hypothesis_settings,
    make_rows_with_bad_ids,
    with_conflicting_columns,
)


@fast_hypothesis_settings
@given(st.text("ab\0😀", min_size=1, max_size=12))
def test_hash_equality_matches_substring_equality(text):
    spans = [
        (a, b, n)
        for a, b, n in product(range(len(text) + 1), repeat=3)
        if max(a, b) + n <= len(text)
    ]
    is_equal = PrefixHashes(pa.array([text])).equal(*np.array(spans).T)
    assert is_equal.tolist() == [
        text[a : a + n] == text[b : b + n] for a, b, n in spans
    ]


def test_fingerprints_are_deterministic_and_distinct_per_text(documents):
    # These Thue-Morse strings collide under every polynomial hash modulo 2**64.
    thue_morse = [
        "".join("ab"[(n.bit_count() + flip) % 2] for n in range(4096))
        for flip in (0, 1)
    ]
    rows = make_rows_with_bad_ids(
        [*thue_morse, "\0", "\0\0", generate_text(0, 300_000), *EDGE_CASE_TEXTS] * 2
    )
    docs_df = with_conflicting_columns(documents(rows), "fingerprint").repartition(3)
    actual = collect_sorted_rows(
        docs_df.select("text", fingerprint("text").alias("digits"))
    )
    distinct = {(text or "", digest) for text, digest in actual}
    assert len(actual) == len(rows)
    assert (
        len(distinct) == len(dict(distinct)) == len({digest for _, digest in distinct})
    )


def test_similarity_is_common_prefix_and_suffix_ratio(table):
    long_text = generate_text(1, 100_000)
    pairs = [*product([None, "", "aa", "aaa", "a😀a", "xa😀a"], repeat=2)]
    pairs.append((long_text, f"{long_text[:400_000]}!{long_text[400_005:]}"))

    def compute_expected(a, b):
        prefix = len(commonprefix([a, b]))
        suffix = len(commonprefix([a[prefix:][::-1], b[prefix:][::-1]]))
        return (
            len(b),
            prefix,
            suffix,
            (prefix + suffix) / max(len(a), len(b)) if a or b else 1.0,
        )

    result_df = table(pairs, "a string, b string").select(
        "*", compare_texts("a", "b")[1].alias("found")
    )
    expected = [(a, b, *compute_expected(a or "", b or "")) for a, b in pairs]
    assert_rows(result_df.select("a", "b", "found.*").drop("fingerprint"), expected)


def test_common_extension_at_arbitrary_offsets(table):
    rows = [
        ("banana", 1, "ananas", 0, 5),
        ("banana", 3, "banana", 1, 3),
        ("😀b", 1, "bb", 0, 1),
    ]
    rows += [
        ("a", -1, "a", 0, 0),
        ("a", 0, "a", 7, 0),
        ("a", None, "a", 0, 0),
        (None, 0, "", 0, 0),
    ]
    offsets_df = table(rows, "a string, i int, b string, j bigint, n bigint")
    assert_rows(offsets_df.withColumn("n", common_extension("a", "i", "b", "j")), rows)


def test_handles_empty_input(documents):
    assert_rows(documents([]).select(fingerprint("text")), [])
