"""Find benchmark text in training documents and take it out. Built-in functions only.

Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters. A window is a run
of consecutive words of a benchmark item; an item that is shorter, but not empty, is one window.
The windows are broadcast by their hashes, so documents are scanned where they lie, and every match
of a hash is verified on the words themselves.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from starcast.llm.tables import (
    join_by_doc_id,
    dedup_by_doc_id,
    select_id_and_text,
    text_or_empty,
)
from starcast.sources.scratch import stage, stage_with_metrics

# All of ASCII but its digits and letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    broadcast_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Per document: ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    ``hit_words`` are the positions, from 0, of the words inside any occurrence of a window.
    ``item_ids`` are the items with an occurring window, sorted as strings. A document is
    contaminated if at least one word and at least ``min_hit_percent`` of its words are hit.

    Null texts have no words. Rows of ``benchmark`` (``item_id``, ``text``) that share an id are one
    item; a row without an id causes hits but is not listed. Null and repeated document ids are
    handled as in ``identified``. Windows that measure more than ``broadcast_bytes`` are joined by a
    shuffle instead, with the same result.
    """
    size = expr(
        "sum(octet_length(concat_ws('', gram, items)) + 16 * (size(gram) + size(items) + 4))"
    )
    windows, measured = stage_with_metrics(
        _build_ngram_index(benchmark, window_words),
        size=size,
        lengths=collect_set(F.size("gram")),
    )
    words = select_id_and_text(dedup_by_doc_id(docs)).select(
        "doc_id", _split_words().alias("words")
    )
    tokens = words.select("*", posexplode_outer("words").alias("start", "word"))
    # A document's first token is kept whether it matches or not, so that one scan reports on all.
    first = coalesce("start", lit(0)) == 0

    if (measured["size"] or 0) <= broadcast_bytes:
        openings = windows.groupBy(xxhash64(col("gram")[0]).alias("opening")).agg(
            collect_set(F.size("gram")).alias("lengths")
        )
        tokens = tokens.join(
            broadcast(openings), xxhash64("word") == col("opening"), "left"
        )
        tokens = tokens.filter(first | isnotnull("lengths"))
        windows = broadcast(windows)
    else:
        tokens = tokens.withColumn("lengths", lit(list(measured["lengths"])))

    runs = tokens.withColumn("length", explode_outer("lengths")).selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "start",
        "slice(words, start + 1, length) AS run",
    )
    # Written as a range, the check of the words stays out of the join key, which is only the hash.
    verified = expr("xxhash64(run) = gram_hash AND run >= gram AND run <= gram")
    matches = runs.join(windows, verified, "left").filter(first | isnotnull("gram"))
    hits = matches.selectExpr(
        "doc_id",
        "n_words",
        "items",
        "sequence(start, start + array_size(gram) - 1) AS covered",
    )
    report = hits.groupBy("doc_id", "n_words").agg(
        _collect_array_union("covered").alias("hit_words"),
        _collect_array_union("items").alias("item_ids"),
    )
    n_hit = F.size("hit_words").cast("long")
    enough = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return report.withColumn("contaminated", enough)


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """The documents that a report of ``find_contamination`` does not call contaminated."""
    contaminated = stage(report.filter("contaminated").select("doc_id"))
    return dedup_by_doc_id(docs).join(contaminated, "doc_id", "left_anti")


def remove_contaminated_words(docs: DataFrame, report: DataFrame) -> DataFrame:
    """All documents, with each hit word and the separators after it cut from ``text``."""
    hits = stage(report.filter(F.size("hit_words") > 0).select("doc_id", "hit_words"))
    joined, found = join_by_doc_id(dedup_by_doc_id(docs), hits)

    def keep_others(pieces: Column) -> Column:
        kept = array_except(sequence(lit(0), F.size(pieces) - 1), found)
        return concat_ws("", transform(kept, lambda position: pieces[position]))

    lead = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    pieces = regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    shortened = concat(lead, transform(array(pieces), keep_others)[0])
    text = when(isnull(found), col("text")).otherwise(shortened)
    return joined.withColumn("text", text).drop(found)


def _split_words() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return array_remove(split(lowered, f"[{_SEPARATORS}]"), "")


def _build_ngram_index(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window (``gram``) with its hash and the ``items`` that have it."""
    items = benchmark.select(
        col("item_id").cast("string"), _split_words().alias("words")
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window_words).alias("gram"))
        .agg(collect_set("item_id").alias("items"))
        .withColumn("gram_hash", xxhash64("gram"))
    )


def _collect_array_union(arrays: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
