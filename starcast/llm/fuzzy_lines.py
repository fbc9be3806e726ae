"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

1. Normalise each line to lower-case words without punctuation.
2. Compute a SimHash (Charikar, 2002) of eight 20-bit blocks. The hyperplanes are sparse: each
   distinct word is assigned to one block by its hash, and a block is the bitwise majority of its
   word hashes. Adding a word changes at most one block, whereas dense hyperplanes affect them all.
3. Join lines on each run of two adjacent blocks. In a long line, scattered edits often leave a run
   unchanged. A run is extended until it covers enough words that a few common ones cannot determine
   it, so in a short line it covers every word and tolerates no edits.
4. To cover that case, also join on the keys from ``edit_keys``, which guarantee a match after a
   small edit in lines of any length.
5. Link lines that share a run or a key if their edit similarity meets the threshold.
6. Keep the first occurrence in each connected component.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starcast.llm.edit_keys import SHORT_LINE_MAX_WORDS, half_line_keys, short_line_keys
from starcast.llm.linking import link_buckets, find_candidate_buckets
from starcast.llm.sieve import bloom_prefilter
from starcast.llm.tables import (
    join_by_doc_id,
    dedup_by_doc_id,
    select_id_and_text,
    temporary_storage_scope,
)
from starcast.operators.skew import tiled_join
from starcast.session import override_settings
from starcast.sources.scratch import stage, stage_with_metrics

_BLOCKS = 8
_MIN_RUN_BLOCKS = 2
# A word is assigned to the block with the highest boundary below its hash.
_BLOCK_BOUNDARIES = [block * 2**64 // _BLOCKS - 2**63 for block in range(_BLOCKS)]
# Bits are counted in parallel in ten lanes packed into a long, in two passes over a block's words.
_LANE_BITS = 6
_LANE_MASK = sum(1 << lane * _LANE_BITS for lane in range(10))
_PASSES = 2
_MAX_LANE_VOTES = 2**_LANE_BITS - 1
# Spark interprets lambdas, so the sum of a block's first hashes is unrolled into plain expressions.
_LISTED_VOTERS = 16
# Whole-stage codegen fuses the sketch's loops into one method that the JIT compiles late or never.
_DISABLE_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}
_SEPARATORS = r"[ \t\r\xA0\p{P}]+"
_ALPHANUMERIC = r"[\p{L}\p{N}]"
# With fewer segments than this, the segmented bound costs nearly as much as the exact distance.
_MIN_SEGMENTS = 8
_LOOKAHEAD_WORDS = 4
_TILE_ROWS = 512


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.8, min_voters: int = 8
) -> DataFrame:
    """Remove exact and near-duplicate lines, adding ``n_removed`` and ``removed_lines`` columns.

    Edit similarity is 1 - (Levenshtein distance / length of the longer line), computed on
    normalised lines. A run of blocks covers at least ``min_voters`` distinct words, or the whole
    line if it has fewer. Lower values improve recall for lines with several scattered edits, but
    compare more unrelated lines. The edits listed in ``edit_keys`` are detected at any value.

    Lines are split on line feeds and numbered from 0. The first occurrence by ``doc_id``, then line
    number, is kept, so duplicates within a document are also removed. Lines without a letter or
    digit are always kept. Null text stays null, and a text with every line removed becomes empty.
    Null and duplicate ids are handled as in ``dedup_by_doc_id``.
    """
    if min_voters < 1:
        raise ValueError("min_voters must be at least 1.")
    docs = dedup_by_doc_id(docs)
    texts = select_id_and_text(docs)
    dedup_keys = ["line_hash", "sketch_hash"]
    with temporary_storage_scope(docs.sparkSession):
        with override_settings(docs.sparkSession, _DISABLE_CODEGEN_CONF):
            lines = stage(_sketch_lines(texts, min_voters))
            distinct = stage(_distinct_lines(lines, dedup_keys))
        duplicated = distinct.filter("copies > 1").hint("shuffle_hash")
        exact_dups = (
            lines.join(duplicated, dedup_keys).filter("node != first").select("node.*")
        )

        entries = distinct.selectExpr("explode(buckets) AS bucket", "first AS node")
        members = find_candidate_buckets(entries)
        verify = partial(
            _similar_pairs,
            stage(_fetch_candidate_lines(texts, members)),
            min_similarity,
        )
        near_dups = link_buckets(members, verify).select("high.*")

        line_numbers = sort_array(collect_set("line_no")).alias("numbers")
        lines_to_remove = (
            exact_dups.union(near_dups).groupBy("doc_id").agg(line_numbers)
        )
        return _remove_lines(docs, stage(lines_to_remove, scoped=False))


def _split_words(line: Column | str) -> Column:
    """Split a line into normalised words. Leading or trailing separators yield empty strings."""
    return split(lower(line), _SEPARATORS)


def _normalise_line(line: Column | str) -> Column:
    return array_join(array_remove(_split_words(line), ""), " ")


def _sketch_lines(texts: DataFrame, min_voters: int) -> DataFrame:
    """Compute each line's ``node`` (document id and line number), ``buckets`` and two dedup hashes.

    Short lines also keep their text in ``short_line``, as it is smaller than the extra keys it yields.
    """
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    word_hashes = transform(_split_words("line"), lambda word: xxhash64(word))
    # Check a prefix first: rlike decodes its entire input, and most lines match near the start.
    has_word = substring("line", 1, 4).rlike(_ALPHANUMERIC) | col("line").rlike(
        _ALPHANUMERIC
    )
    tokenised = lines.filter(has_word).select(
        struct("doc_id", "line_no").alias("node"),
        array_remove(word_hashes, xxhash64(lit(""))).alias("words"),
        "line",
    )
    short_line = when(
        F.size("words") <= SHORT_LINE_MAX_WORDS, _normalise_line("line")
    ).alias("short_line")
    hashed = tokenised.select(
        "node", "words", short_line, xxhash64("words").alias("line_hash")
    )
    blocks = {f"block_{n}": _simhash_block(f"voters_{n}") for n in range(_BLOCKS)}
    run_hashes = array([_hash_block_run(start, min_voters) for start in range(_BLOCKS)])
    buckets = concat(run_hashes, half_line_keys(col("words")))
    return (
        _with_block_word_hashes(hashed)
        .withColumns(blocks)
        .select("node", "line_hash", "short_line", buckets.alias("buckets"))
        .withColumn("sketch_hash", xxhash64("buckets"))
    )


def _distinct_lines(lines: DataFrame, dedup_keys: list[str]) -> DataFrame:
    """Return each distinct line's ``first`` node, row count (``copies``) and all ``buckets``."""
    distinct = lines.groupBy(dedup_keys).agg(
        F.min("node").alias("first"),
        count("*").alias("copies"),
        any_value("buckets").alias("buckets"),
        any_value("short_line").alias("short_line"),
    )
    short_line = col("short_line")
    extra_keys = when(short_line.isNotNull(), short_line_keys(short_line)).otherwise(
        array()
    )
    return distinct.withColumn("buckets", concat("buckets", extra_keys)).drop(
        "short_line"
    )


def _with_block_word_hashes(lines: DataFrame) -> DataFrame:
    """Assign the distinct hashes in ``words`` to blocks by sorting them with the block boundaries.

    Each block is capped at the count a lane can hold. Lines with many hundreds of distinct words
    use only each block's lowest hashes, which samples words regardless of their position.
    """
    bounds = [lit(bound).cast("long") for bound in _BLOCK_BOUNDARIES]
    positions = {
        f"fence_{n}": array_position("ballot", bound) for n, bound in enumerate(bounds)
    }
    positions[f"fence_{_BLOCKS}"] = F.size("ballot") + 1
    block_sizes = {
        f"size_{n}": expr(
            f"int(least(fence_{n + 1} - fence_{n} - 1, {_MAX_LANE_VOTES}))"
        )
        for n in range(_BLOCKS)
    }
    word_hashes = {
        f"voters_{n}": expr(f"slice(ballot, int(fence_{n}) + 1, size_{n})")
        for n in range(_BLOCKS)
    }
    with_bounds = lines.withColumn(
        "ballot", sort_array(array_union("words", array(bounds)))
    )
    return (
        with_bounds.withColumns(positions)
        .withColumns(block_sizes)
        .withColumns(word_hashes)
    )


def _simhash_block(hashes_col: str) -> Column:
    """Compute one SimHash block: the strict majority of each lane's lowest two bits over the hashes."""

    def majority_bits(bit: int) -> Column:
        mask = _LANE_MASK << bit
        # Bias each lane so its top bit is set when more than half of the hashes have this bit set.
        bias = (_MAX_LANE_VOTES // 2 - shiftright(F.size(hashes_col), 1)) * mask
        terms = [
            f"(coalesce(get({hashes_col}, {i}), 0L) & {mask})"
            for i in range(_LISTED_VOTERS)
        ]
        tail_sum = aggregate(
            F.slice(hashes_col, _LISTED_VOTERS + 1, _MAX_LANE_VOTES),
            bias,
            lambda acc, word_hash: acc + word_hash.bitwiseAND(mask),
        )
        tail = when(F.size(hashes_col) > _LISTED_VOTERS, tail_sum).otherwise(bias)
        return shiftright(expr(" + ".join(terms)) + tail, _LANE_BITS - 1).bitwiseAND(
            mask
        )

    return reduce(add, map(majority_bits, range(_PASSES)))


def _hash_block_run(start: int, min_voters: int) -> Column:
    """Hash the run of blocks beginning at ``start``, wrapping around after the last block."""
    order = [(start + step) % _BLOCKS for step in range(_BLOCKS)]
    run = [col(f"block_{n}") for n in order[:_MIN_RUN_BLOCKS]]
    for step in range(_MIN_RUN_BLOCKS, _BLOCKS):
        n_words = reduce(add, (col(f"size_{n}") for n in order[:step]))
        run.append(when(n_words < min_voters, col(f"block_{order[step]}")))
    return xxhash64(lit(start), *run)


def _fetch_candidate_lines(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the normalised ``line`` for each node in a candidate bucket."""
    by_doc = members.groupBy("node.doc_id").agg(
        collect_set("node.line_no").alias("numbers")
    )
    candidates, metrics = stage_with_metrics(by_doc, rows=count("*"))
    joined, line_numbers_col = join_by_doc_id(
        bloom_prefilter(texts, candidates, "doc_id", metrics["rows"]),
        candidates,
        "inner",
    )
    doc_lines = joined.select(
        "doc_id", line_numbers_col, split("text", "\n").alias("lines")
    )
    return doc_lines.withColumn("line_no", explode(line_numbers_col)).select(
        struct("doc_id", "line_no").alias("node"),
        _normalise_line(expr("lines[line_no]")).alias("line"),
    )


def _similar_pairs(
    line_texts: DataFrame, min_similarity: float, groups: DataFrame
) -> DataFrame:
    unsettled = groups.filter("NOT settled").selectExpr(
        "group", "node AS own", "component AS ours"
    )
    pairs = (
        tiled_join(unsettled, groups, "group", ["own", "node"], _TILE_ROWS)
        .filter("component != ours AND (settled OR own < node)")
        .selectExpr("greatest(own, node) AS high", "least(own, node) AS low")
        .distinct()
    )
    with_texts = pairs.join(line_texts.toDF("high", "a"), "high").join(
        line_texts.toDF("low", "b"), "low"
    )
    return with_texts.filter(edit_similar(col("a"), col("b"), min_similarity)).select(
        "high", "low"
    )


def edit_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Return whether the edit similarity of two strings is at least ``min_similarity``.

    Edit distance takes quadratic time, so the common prefix and suffix, which do not affect it, are
    trimmed first.
    """
    max_len = greatest(length(a), length(b))
    max_edits = floor(max_len * (1 - min_similarity) + 1e-9).cast("int")
    # Bind the trimmed pair to a lambda argument so it is evaluated only once.
    trimmed = array(_trim_common_affixes(a, b))
    within_limit = exists(
        trimmed, lambda pair: _within_distance(pair["a"], pair["b"], max_edits)
    )
    return (F.abs(length(a) - length(b)) <= max_edits) & within_limit


def _trim_common_affixes(a: Column, b: Column) -> Column:
    """Trim the common prefix and suffix in halving steps, returning a struct of ``a`` and ``b``."""

    def make_trimmer(get_affix: Callable, get_remainder: Callable) -> Callable:
        def trim(pair: Column, exponent: Column) -> Column:
            size = call_function("shiftleft", lit(1), exponent)
            remainders = [
                get_remainder(pair[n], length(pair[n]) - size).alias(n) for n in "ab"
            ]
            is_common = get_affix(pair["a"], size) == get_affix(pair["b"], size)
            return when(is_common, struct(remainders)).otherwise(pair)

        return trim

    exponents = sequence(log2(least(length(a), length(b)) + 1).cast("int"), lit(0))
    without_prefix = aggregate(
        exponents, struct(a.alias("a"), b.alias("b")), make_trimmer(left, right)
    )
    return aggregate(exponents, without_prefix, make_trimmer(right, left))


def _within_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Any valid edit sequence gives an upper bound. Three cheap bounds short-circuit most similar
    pairs: replacing everything, replacing all unmatched words, and summing per-segment distances.
    """
    max_len = greatest(length(a), length(b))

    def distance(x: Column, y: Column) -> Column:
        return coalesce(when(x == y, 0), levenshtein(x, y), length(x), length(y))

    def sum_segment_distances(pattern: str) -> Column:
        segments = [
            regexp_extract_all(text, lit(f"(?s){pattern}"), 0) for text in (a, b)
        ]
        return aggregate(zip_with(*segments, distance), lit(0), add)

    word_checks = [
        bound <= max_edits
        for bound in (_unmatched_chars(a, b), sum_segment_distances(".[^ ]{0,63}"))
    ]
    segment_checks = [
        (max_len > _MIN_SEGMENTS * width)
        & (sum_segment_distances(f".{{1,{width}}}") <= max_edits)
        for width in (64, 512)
    ]
    exact_check = call_function("levenshtein", a, b, max_edits) >= 0
    return reduce(
        or_, [max_len <= max_edits, *word_checks, *segment_checks, exact_check]
    )


def _unmatched_chars(a: Column, b: Column) -> Column:
    """Count unmatched characters in both strings after greedy word matching with bounded lookahead."""

    def count_matched_chars(b_words: Column) -> Column:
        def match_word(state: Column, word: Column) -> Column:
            n_chars = (state["chars"] + length(word) + 1).alias("chars")
            matches = [
                when(
                    get(b_words, pos) == word, struct((pos + 1).alias("next"), n_chars)
                )
                for pos in (
                    state["next"] + offset for offset in range(_LOOKAHEAD_WORDS)
                )
            ]
            return coalesce(*matches, state)

        initial_state = struct(lit(0).alias("next"), lit(0).alias("chars"))
        return aggregate(split(a, " "), initial_state, match_word)["chars"]

    # Every word, including the last, is counted with a trailing space.
    n_matched = transform(array(split(b, " ")), count_matched_chars)[0]
    return length(a) + length(b) + 2 - 2 * n_matched


def _remove_lines(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    joined, line_numbers_col = join_by_doc_id(docs, lines_to_remove)
    line_numbers = col(line_numbers_col)

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
        return concat_ws("\n", transform(keep_indices, lambda i: lines[i]))

    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    deduped_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    removed_lines = coalesce(line_numbers, array().cast("array<int>"))
    output_columns = {
        "text": when(line_numbers.isNull(), col("text")).otherwise(deduped_text),
        "n_removed": F.size(removed_lines).cast("long"),
        "removed_lines": removed_lines,
    }
    return joined.withColumns(output_columns).drop(line_numbers_col)
