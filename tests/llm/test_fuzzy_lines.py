"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import random
import unicodedata
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from starcast.llm import fuzzy_lines, queries
from starcast.llm.fuzzy_lines import dedup_lines, edit_similar
from tests.helpers import assert_rows, capture_executed_plans, collect_sorted_rows
from tests.llm.corpora import (
    generate_words,
    generate_text,
    make_rows_with_bad_ids,
    with_conflicting_columns,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def is_similar(a, b):
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


def normalise_line(line):
    cleaned = "".join(
        " " if unicodedata.category(c)[0] == "P" else c for c in line.lower()
    )
    return " ".join(cleaned.split())


def brute_force_deduplicate(texts):
    lines = dict.fromkeys(
        normalise_line(line) for text in texts for line in text.split("\n")
    )
    groups = {line: line for line in lines}
    for a, b in combinations(lines, 2):
        if groups[a] != groups[b] and is_similar(a, b):
            groups = {
                line: groups[a] if g == groups[b] else g for line, g in groups.items()
            }
    seen = set()
    for text in texts:
        deduped_lines = []
        for line in text.split("\n"):
            if (group := groups[normalise_line(line)]) not in seen:
                seen.add(group)
                deduped_lines.append(line)
        yield "\n".join(deduped_lines)


def test_matches_brute_force_deduplication(documents):
    rng, lines = random.Random(0), []
    for seed in range(3):
        words = generate_words(seed, 24)
        # Permutations of the same words share every SimHash block but fail the edit distance check.
        for permutation in (
            words,
            rng.sample(words, len(words)),
            rng.sample(words, len(words)),
        ):
            for _ in range(7):
                variant = permutation[:]
                variant.insert(
                    rng.randrange(24), rng.choice([rng.choice(words), "new", "other"])
                )
                lines.append(" ".join(variant))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 3]) for start in range(0, len(lines), 3)]
    expected = list(brute_force_deduplicate(texts))
    assert 9 <= sum(len(text.splitlines()) for text in expected) < 25
    assert_rows(
        dedup_lines(documents(texts)).select("doc_id", "text"), enumerate(expected)
    )


def test_meets_near_duplicate_recall_and_keeps_originals(documents):
    # Each case is (words per line, number of edited words, minimum recall).
    cases = [(15, 1, 1), (30, 1, 1), (50, 1, 1), (50, 2, 0.9), (100, 3, 0.8)]
    rng, trials, texts = random.Random(2), 200, []
    for length, n_edits, _ in cases:
        for _ in range(trials):
            words = generate_words(len(texts), length)
            edit_positions = rng.sample(range(length), n_edits)
            edited = [
                f"{word}s" if n in edit_positions else word
                for n, word in enumerate(words)
            ]
            texts.append(f"{' '.join(words)}\n{' '.join(edited)}")
    removed = [
        row.removed_lines
        for row in dedup_lines(documents(texts)).sort("doc_id").collect()
    ]
    assert all(line_numbers in ([], [1]) for line_numbers in removed)
    for i, (*_, min_recall) in enumerate(cases):
        assert removed[i * trials : (i + 1) * trials].count([1]) >= min_recall * trials


def test_removes_short_footers_differing_by_date_number_or_name(documents):
    # Synthetic footer templates.
    footers = [
        ("Copyright {} Example Corp. All rights reserved.", "2023", "2024"),
        ("Last updated on {} by the team", "2023-01-05", "2024-02-17"),
        ("Licensed to {} under the Example Licence", "Ann Lee", "Bo Ray"),
        ("Page {}", "1", "2"),
        ("{}letter", "News", "News-"),
        ("山川異域風月同天{}寄諸佛子共結來緣", "一二", "三"),
    ]
    texts = [
        f"{footer.format(old)}\n{footer.format(new)}" for footer, old, new in footers
    ]
    result_df = dedup_lines(documents(texts)).select("doc_id", "removed_lines")
    assert_rows(result_df, [(doc_id, [1]) for doc_id in range(len(texts))])


def test_detects_all_near_duplicates_with_one_small_edit_at_any_length(documents):
    pairs = []
    for length in [*range(2, 21), 25, 26, 33]:
        edit_sizes = [(1, 1), (0, 1), (1, 0), *[(3, 3), (3, 0)] * (length >= 18)]
        for pos in range(length):
            for n_deleted, n_inserted in edit_sizes:
                words = generate_words(len(pairs), length)
                edited = [*words[:pos], *["x"] * n_inserted, *words[pos + n_deleted :]]
                pairs.append((" ".join(words), " ".join(edited)))
    rng = random.Random(3)
    cjk_chars = [chr(0x4E00 + n) for n in range(2000)]
    for length in range(4, 45):
        for pos in range(length):
            line = "".join(rng.choices(cjk_chars, k=length))
            n_deleted = max(length // 5, 1)
            edited = (
                line[:pos] + "x" * rng.randint(0, n_deleted) + line[pos + n_deleted :]
            )
            if 10 <= length <= 14:
                edited = f"{line[:pos]}x{line[pos + 1 :]}"[1:]
            pairs.append((line, edited))
    result_df = dedup_lines(documents(map("\n".join, pairs))).select(
        "doc_id", "removed_lines"
    )
    assert_rows(
        result_df,
        [(n, [1] if is_similar(*pair) else []) for n, pair in enumerate(pairs)],
    )


def test_ignores_punctuation_and_whitespace_differences(documents):
    words = generate_words(5, 60)
    texts = [" ".join(words), " ,  ".join([*words, "more"])]
    assert_rows(
        dedup_lines(documents(texts)).select("doc_id", "n_removed"), [(0, 0), (1, 1)]
    )


def test_rejects_zero_min_voters(documents):
    with pytest.raises(ValueError, match="min_voters"):
        dedup_lines(documents([]), min_voters=0)


def test_edit_similarity_matches_reference(table):
    rng, base = random.Random(1), generate_text(1, 25)
    pairs = [
        ("abcde", "abcdx"),
        ("abcde", "abcxx"),
        ("山川異域風", "山川異域"),
        ("", ""),
        (base, base[30:]),
    ]
    pairs += [
        (base, "".join(c for c in base if rng.random() > 0.1)[5:] + "x" * n)
        for n in range(25)
    ]
    long_text = generate_text(3, 80)
    pairs += [
        ("abcd", "abcd "),
        ("abcd", "abcd e"),
        ("a b c d e", "a b c d"),
        ("abcd ", "abcd  "),
    ]
    pairs += [
        (long_text, long_text[pos:])
        for pos in (3, 40, len(long_text) // 5, len(long_text) // 5 + 1)
    ]
    pairs += [
        (long_text, long_text.replace(" ", "s ")),
        (long_text, generate_text(4, 80)),
    ]
    result_df = table(pairs, "a string, b string").select(
        "*", edit_similar(col("a"), col("b"), 0.8)
    )
    assert_rows(result_df, [(a, b, is_similar(a, b)) for a, b in pairs])


def test_edit_similarity_matches_reference_with_common_prefix_and_suffix(table):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("a\U0001f600", repeat=size)
    ]
    pairs = [
        (f"{prefix}{a}{suffix}", f"{prefix}{b}{suffix}")
        for prefix, suffix in [("", ""), ("aé a", ""), ("a", "aa \U0001f600a")]
        for a, b in combinations(texts, 2)
    ]
    result_df = table(pairs, "a string, b string").select(
        "*", edit_similar(col("a"), col("b"), 0.8)
    )
    assert_rows(result_df, [(a, b, is_similar(a, b)) for a, b in pairs])


def test_simhash_block_is_bitwise_majority_for_any_hash_count(table):
    rng = random.Random(4)
    bits = [6 * lane + bit for lane in range(10) for bit in (0, 1)]
    hash_lists = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in range(64)
    ]
    hash_lists += [[-1] * 63, [0] * 63]
    expected = [
        sum(
            1 << bit
            for bit in bits
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
        for hashes in hash_lists
    ]
    df = table(enumerate(hash_lists), "number int, voters array<bigint>")
    assert_rows(
        df.select("number", fuzzy_lines._simhash_block("voters")), enumerate(expected)
    )


def test_handles_edge_cases(documents):
    long_line = generate_text(2, 80_000)
    texts = [
        None,
        "",
        long_line,
        f"{long_line} more",
        "Hello, World!\n\n---\nhello world",
        "\n---\nHELLO\tworld\r\nnew",
    ]
    docs_df = with_conflicting_columns(
        documents(make_rows_with_bad_ids(texts)), "n_removed", "lines", "line"
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    assert_rows(
        result_df.select("doc_id", "text", "n_removed", "removed_lines", "lines"),
        [
            (0, None, 0, [], "junk"),
            (1, "", 0, [], "junk"),
            (2, long_line, 0, [], "junk"),
            (3, "", 1, [0], "junk"),
            (4, "Hello, World!\n\n---", 1, [3], "junk"),
            (5, "\n---\nnew", 1, [2], "junk"),
        ],
    )


def test_handles_empty_input(documents):
    assert_rows(dedup_lines(documents([])), [])


def test_deduplicates_sample_without_python_udfs(spark, small_tables, sample_texts):
    with capture_executed_plans() as plans:
        rows = collect_sorted_rows(queries.deduplicated_lines(spark, small_tables))
    deduped = [normalise_line(line) for row in rows for line in row[1].splitlines()]
    distinct = {
        normalise_line(line) for text in sample_texts for line in text.split("\n")
    }
    assert len(deduped) == len(set(deduped)) and 0.97 * len(distinct) < len(
        deduped
    ) < len(distinct)
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "Pandas", "RDD")
    )
