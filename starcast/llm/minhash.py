"""Cluster near-duplicate documents using MinHash LSH over word shingles (Broder, 1997).

1. Compute each document's signature: the minimum of each of many universal hash functions over its
   shingle set. Documents with identical sets share one representative in the remaining steps.
2. Assign documents to the same bucket if they match on an entire band of the signature.
3. Filter candidate pairs by comparing their full signatures.
4. Verify the remaining pairs on their full shingle sets, so no edge depends on an estimate.
5. Find connected components with the large-star/small-star algorithm.

Buckets are compared in tiles of bounded size, and each tile returns only a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, struct

from starcast.llm import arrays
from starcast.llm.linking import link_buckets, find_candidate_buckets
from starcast.llm.tables import (
    dedup_by_doc_id,
    select_id_and_text,
    temporary_storage_scope,
)
from starcast.operators.skew import prepare_skew_join_lookup
from starcast.sources.scratch import stage

_BLOCK_BYTES = 2**21
_TILE_ROWS = 128
_BAND_BITS = 8
_CACHED_SHINGLES = 2**15
_CANDIDATE_SCHEMA = "node long, text string, signature binary"
_EDGE_SCHEMA = "high long, low long"
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no band with probability (1 - s**band_rows)**bands. With
    the defaults, this false negative rate is 5e-5 at 0.8, 4e-7 at 0.85 and 2e-10 at 0.9.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 25
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 < self.bands <= 2**_BAND_BITS):
            raise ValueError(
                "min_percent must be from 1 to 100, and bands from 1 to 256."
            )

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> float:
        """The required number of matching hashes: five standard deviations below the threshold."""
        threshold = self.min_percent / 100
        return self.hashes * threshold - 5 * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept`` per document.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than the
    shingle size forms a single shingle. Null and empty texts have no shingles and never match. The
    threshold is inclusive. Null and duplicate ids are handled as in ``dedup_by_doc_id``.
    """
    texts = select_id_and_text(dedup_by_doc_id(docs))
    with temporary_storage_scope(docs.sparkSession):
        sketches = stage(
            texts.mapInArrow(partial(_compute_sketches, settings), _SKETCH_SCHEMA)
        )
        non_empty = sketches.filter("n_shingles > 0")
        representatives = stage(
            non_empty.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        nodes = non_empty.withColumnRenamed("doc_id", "node").join(
            representatives.select("node"), "node"
        )
        members = find_candidate_buckets(
            nodes.select(explode("buckets").alias("bucket"), "node")
        )

        candidate_ids = members.select("node").distinct().hint("shuffle_hash")
        candidate_texts = texts.toDF("node", "text").join(candidate_ids, "node")
        candidates = stage(
            candidate_texts.mapInArrow(
                partial(_add_signatures, settings), _CANDIDATE_SCHEMA
            )
        )
        stars = link_buckets(members, partial(_verify_candidates, settings, candidates))

        digest_roots = representatives.join(stars, col("node") == col("high"), "left")
        groups = sketches.join(digest_roots, "digest", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(low, node, doc_id) AS component_id"
        )
        return stage(
            groups.withColumn("kept", expr("doc_id = component_id")), scoped=False
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep only the document with the lowest id in each group from ``near_duplicate_groups``."""
    duplicate_ids = (
        near_duplicate_groups(docs, settings).filter("NOT kept").select("doc_id")
    )
    return dedup_by_doc_id(docs).join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets."""
    codes, offsets, hashes = arrays.encode_words(texts)
    # Pad the end of each text so that short texts still produce one shingle.
    words = np.insert(hashes[codes], offsets[1:].repeat(shingle_words - 1), 0)
    keys = arrays.mix64(words[: len(words) - shingle_words + 1])
    for step in range(1, shingle_words):
        keys = arrays.combine_hashes(keys, words[step : step + len(keys)])
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    keys = keys[
        arrays.concat_ranges(
            offsets[:-1] + (shingle_words - 1) * np.arange(len(texts)), counts
        )
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        keys[start:end].sort()
    distinct_mask = keys != np.roll(keys, 1)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return keys[distinct_mask], arrays.lengths_to_offsets(distinct_mask)[offsets]


def _compute_sketches(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
        shingles, offsets = shingle_sets(block["text"], settings.shingle_words)
        signatures = _compute_signatures(settings, shingles, offsets)
        band_keys = np.zeros((block.num_rows, settings.bands), np.uint64)
        for row in range(settings.band_rows):
            band_keys = arrays.combine_hashes(
                band_keys, signatures[:, row :: settings.band_rows]
            )
        buckets = band_keys << _BAND_BITS | np.arange(settings.bands, dtype=np.uint64)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ],
                "buckets": list(buckets.view(np.int64)),
            }
        )


def _add_signatures(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a ``signature`` column. Few documents need it, so it is recomputed, not stored."""
    for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
        signatures = _compute_signatures(
            settings, *shingle_sets(block["text"], settings.shingle_words)
        )
        yield block.append_column(
            "signature", [signature.tobytes() for signature in signatures]
        )


def _compute_signatures(
    settings: MinHashSettings, shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute one signature row per text using multiply-add-shift hashing (Dietzfelbinger, 1996)."""
    rng = np.random.default_rng(settings.seed)
    hash_params = rng.integers(2**64, size=(settings.hashes, 2), dtype=np.uint64)
    minima = np.full((settings.hashes, len(offsets) - 1), 2**64 - 1, np.uint64)
    text_indices = arrays.offsets_to_row_indices(offsets)
    for start in range(0, len(shingles), _CACHED_SHINGLES):
        chunk = slice(start, start + _CACHED_SHINGLES)
        keys, run_starts = shingles[chunk] >> 32, arrays.run_starts(text_indices[chunk])
        chunk_minima = [
            np.minimum.reduceat(keys * a + b, run_starts) for a, b in hash_params
        ]
        rows = text_indices[chunk][run_starts]
        minima[:, rows] = np.minimum(minima[:, rows], chunk_minima)
    return (minima.T >> 32).astype("<u4", order="C")


def _verify_candidates(
    settings: MinHashSettings, evidence: DataFrame, groups: DataFrame
) -> DataFrame:
    """Filter each tile's pairs by signature, then join in the texts to verify the remaining pairs."""
    member = struct("node", "component", "slice", "signature")
    tiles = _tile_groups(groups.join(evidence.drop("text"), "node")).groupBy(
        "tile", "bucket"
    )
    filtered = tiles.agg(collect_list(member).alias("members")).mapInArrow(
        partial(_filter_by_signature, settings),
        "tile struct<group long, first long, second long>, node long, partners array<long>",
    )
    with_texts = filtered.join(evidence.drop("signature"), "node").groupBy("tile")
    return with_texts.applyInArrow(
        lambda tile: _find_spanning_edges(settings, tile), _EDGE_SCHEMA
    ).distinct()


def _tile_groups(groups: DataFrame) -> DataFrame:
    """Hash-partition each group into slices and build a tile for each slice pair to compare.

    Slices of unsettled rows are numbered first.
    """
    slice_counts = groups.groupBy("group").agg(
        expr(f"ceil(count_if(NOT settled) / {_TILE_ROWS}) AS open"),
        expr(f"ceil(count_if(settled) / {_TILE_ROWS}) AS closed"),
    )
    slice_expr = "if(settled, open + pmod(hash(node), closed), pmod(hash(node), open))"
    tile_expr = (
        "(group, least(slice, other) AS first, greatest(slice, other) AS second)"
    )
    return (
        groups.join(prepare_skew_join_lookup(slice_counts), "group")
        .withColumn("slice", expr(slice_expr))
        .withColumn(
            "other", expr("explode(sequence(0L, open + if(settled, 0, closed) - 1))")
        )
        .withColumn("tile", expr(tile_expr))
    )


def _filter_by_signature(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes in each tile that belong to a pair with similar signatures.

    Both nodes are emitted, but only one lists the other in ``partners``.
    """
    for batch in batches:
        *id_arrays, signature_bytes = batch["members"].flatten().flatten()
        node_ids, component_ids, slice_ids = (
            arr.to_numpy(zero_copy_only=False) for arr in id_arrays
        )
        signatures = (
            arrays.flat_bytes(signature_bytes)[0]
            .view("<u4")
            .reshape(-1, settings.hashes)
        )
        offsets = arrays.lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        bands = batch["bucket"].fill_null(0).to_numpy() % 2**_BAND_BITS
        tile_indices, nodes, partners = [], [], []
        for tile_idx, tile in enumerate(batch["tile"].to_pylist()):
            rows = np.arange(offsets[tile_idx], offsets[tile_idx + 1])
            adjacency = {}
            right_rows = rows[slice_ids[rows] == tile["second"]]
            for row in rows[slice_ids[rows] == tile["first"]]:
                is_new_pair = (slice_ids[right_rows] != slice_ids[row]) | (
                    right_rows > row
                )
                other_rows = right_rows[
                    is_new_pair & (component_ids[right_rows] != component_ids[row])
                ]
                matches = signatures[row] == signatures[other_rows]
                if neighbours := node_ids[
                    other_rows[_select_candidates(settings, matches, bands[tile_idx])]
                ].tolist():
                    adjacency = (
                        dict.fromkeys(neighbours, ())
                        | adjacency
                        | {node_ids[row]: neighbours}
                    )
            tile_indices += [tile_idx] * len(adjacency)
            nodes += adjacency.keys()
            partners += adjacency.values()
        yield pa.record_batch(
            {
                "tile": batch["tile"].take(pa.array(tile_indices, pa.int64())),
                "node": pa.array(nodes, pa.int64()),
                "partners": pa.array(partners, pa.list_(pa.int64())),
            }
        )


def _select_candidates(
    settings: MinHashSettings, matches: np.ndarray, band: int
) -> np.ndarray:
    """Return row indices with enough matching hashes, skipping pairs covered by an earlier band."""
    candidates = np.flatnonzero(matches.sum(axis=1) >= settings.min_agreement)
    band_matches = matches[candidates].reshape(-1, settings.bands, settings.band_rows)
    return candidates[~band_matches[:, :band].all(axis=2).any(axis=1)]


def _find_spanning_edges(settings: MinHashSettings, tile: pa.Table) -> pa.Table:
    """Verify a tile's pairs on full shingle sets and link each node to its component's lowest id."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    node_shingles = []
    for block in arrays.iter_text_blocks(tile.to_batches(), _BLOCK_BYTES):
        shingles, offsets = shingle_sets(block["text"], settings.shingle_words)
        node_shingles += np.split(shingles, offsets[1:-1])
    roots = nodes.copy()
    for row, partners in enumerate(tile["partners"].to_pylist()):
        for other in np.searchsorted(nodes, partners):
            if roots[row] != roots[other] and _meets_jaccard_threshold(
                settings, node_shingles[row], node_shingles[other]
            ):
                low, high = sorted([roots[row], roots[other]])
                roots[roots == high] = low
    return pa.table({"high": nodes, "low": roots}).filter(nodes != roots)


def _meets_jaccard_threshold(
    settings: MinHashSettings, a: np.ndarray, b: np.ndarray
) -> bool:
    n_common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * n_common >= settings.min_percent * (len(a) + len(b) - n_common)
