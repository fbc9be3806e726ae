"""Rolling-hash fingerprints of texts and substrings, using polynomial prefix hashes.

A substring's hash is the sum of (code point + 1) * base ** position, modulo each of three primes
(Karp and Rabin, 1987). With precomputed prefix sums, any substring can be hashed in constant time,
and the longest common extension of two positions is found by binary search. The 96-bit hash
protects against accidental collisions but is not cryptographically secure.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starcast.llm.arrays import blocks, flat_code_points

# The three largest primes below 2**32, so the product of two residues fits in 64 bits.
_PRIMES = np.array([[2**32 - 5], [2**32 - 17], [2**32 - 65]], np.uint64)
_BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)
_BLOCK_BYTES = 2**20


class PrefixHashes:
    """Polynomial prefix hashes over concatenated texts. Positions are code point offsets."""

    def __init__(self, texts: pa.Array):
        code_points, self.offsets = flat_code_points(texts)
        size = len(code_points)
        self._powers = np.empty((len(_BASES), size + 1), np.uint32)
        self._sums = np.zeros((len(_BASES), size + 1), np.uint64)
        self._unshift = np.empty_like(_PRIMES)
        for row, (base, prime) in enumerate(
            zip(_BASES, _PRIMES.ravel().tolist(), strict=True)
        ):
            self._powers[row] = terms = _powers(base, prime, size + 1)
            terms[:size] *= code_points + 1
            np.cumsum(terms[:size] % prime, out=self._sums[row, 1:])
            self._unshift[row] = pow(base, -size, prime)

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of the given spans, one row per prime."""
        return self._shifted_to_end(starts, lengths) * self._unshift % _PRIMES

    def equal(
        self, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of spans has matching hashes."""
        hashes = self._shifted_to_end(starts, lengths)
        return (hashes == self._shifted_to_end(other_starts, lengths)).all(axis=0)

    def common_extension(
        self,
        positions: np.ndarray,
        other_positions: np.ndarray,
        limits: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the match length after (or before) each pair of positions, up to ``limits``."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backward else 0
            is_match = self.equal(positions - shift, other_positions - shift, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def _shifted_to_end(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sums = (self._sums[:, starts + lengths] - self._sums[:, starts]) % _PRIMES
        return sums * self._powers[:, -1 - starts] % _PRIMES


def fingerprint(text: Column | str) -> Column:
    """Return a 24-digit hex fingerprint of the text. Null is treated as an empty string."""
    return compare_texts(text)[0]["fingerprint"]


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return an array of structs comparing ``text`` with itself and then with each of ``others``.

    Each struct has ``n_chars``, ``fingerprint``, ``common_prefix``, ``common_suffix`` and
    ``likeness``. The prefix and suffix do not overlap, and ``likeness`` is their combined length
    divided by the length of the longer text. It is 1 only for equal texts, including two empty
    ones. Null is treated as an empty string. Rows are processed independently, so ids, duplicates
    and other columns do not affect the result.
    """
    fields = "n_chars long, fingerprint string, common_prefix long, common_suffix long"

    @arrow_udf(f"array<struct<{fields}, likeness double>>")
    def compare_udf(*columns: pa.Array) -> pa.Array:
        return _apply_by_block(_compare_block, columns)

    return compare_udf(text, *others)


def common_extension(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
) -> Column:
    """Return the number of consecutive matching code points from the given 0-based positions.

    Two spans of length n are equal if the result is at least n. Returns 0 if either position is
    null or out of bounds.
    """

    @arrow_udf("long")
    def extension_udf(
        a: pa.Array, b: pa.Array, start_a: pa.Array, start_b: pa.Array
    ) -> pa.Array:
        return _apply_by_block(
            _common_extension_lengths,
            [a, b],
            [start_a.fill_null(-1), start_b.fill_null(-1)],
        )

    return extension_udf(text, other, start, other_start)


def _apply_by_block(
    func: Callable[..., pa.Array],
    texts: Sequence[pa.Array],
    extra_columns: Sequence[pa.Array] = (),
) -> pa.Array:
    """Apply ``func`` to each block's hashes, starts and lengths (indexed by column, then row)."""
    columns = [*(column.fill_null("") for column in texts), *extra_columns]
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(int)
        for column in columns[: len(texts)]
    )
    results = []
    for block in blocks(
        pa.record_batch(columns, [""] * len(columns)), sizes, _BLOCK_BYTES
    ):
        hashes = PrefixHashes(pa.concat_arrays(block.columns[: len(texts)]))
        starts = hashes.offsets[:-1].reshape(len(texts), -1)
        lengths = np.diff(hashes.offsets).reshape(len(texts), -1)
        results.append(func(hashes, starts, lengths, *block.columns[len(texts) :]))
    return pa.concat_arrays(results)


def _compare_block(
    hashes: PrefixHashes, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    n_columns = len(starts)
    ref_starts = starts[0].repeat(n_columns)
    ref_lengths = lengths[0].repeat(n_columns)
    starts = starts.T.ravel()
    lengths = lengths.T.ravel()
    min_len = np.minimum(ref_lengths, lengths)
    max_len = np.maximum(ref_lengths, lengths)
    prefix_len = hashes.common_extension(ref_starts, starts, min_len)
    suffix_len = hashes.common_extension(
        ref_starts + ref_lengths, starts + lengths, min_len - prefix_len, backward=True
    )
    digests = (
        hashes.spans(starts, lengths)
        .T.astype(">u4")
        .tobytes()
        .hex(" ", 4 * len(_BASES))
    )
    fields = {
        "n_chars": lengths,
        "fingerprint": digests.split(),
        "common_prefix": prefix_len,
        "common_suffix": suffix_len,
        "likeness": np.where(
            max_len > 0, (prefix_len + suffix_len) / np.maximum(max_len, 1), 1.0
        ),
    }
    row_offsets = np.arange(0, len(starts) + 1, n_columns, dtype=np.int32)
    return pa.ListArray.from_arrays(
        row_offsets, pa.record_batch(fields).to_struct_array()
    )


def _common_extension_lengths(
    hashes: PrefixHashes, starts: np.ndarray, lengths: np.ndarray, *at: pa.Array
) -> pa.Array:
    offsets = np.array([column.to_numpy() for column in at], np.int64)
    offsets = np.where(offsets < 0, lengths, np.minimum(offsets, lengths))
    return pa.array(
        hashes.common_extension(*(starts + offsets), (lengths - offsets).min(axis=0))
    )


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    """Return ``base ** i % prime`` for each i in ``range(count)``, computed by doubling."""
    powers, n_filled = np.ones(count, np.uint64), 1
    while n_filled < count:
        n_new = min(n_filled, count - n_filled)
        powers[n_filled : n_filled + n_new] = (
            powers[:n_new] * pow(base, n_filled, prime) % prime
        )
        n_filled += n_new
    return powers
