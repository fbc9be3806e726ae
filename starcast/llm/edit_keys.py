"""Blocking keys for fuzzy joins between normalised lines that differ by a small edit.

Two lines are guaranteed to share a key from ``half_line_keys`` or ``short_line_keys`` if

* one word was replaced, inserted or deleted and another word remains, regardless of line length;
* one has over ``SHORT_LINE_MAX_WORDS`` words, and they differ within three consecutive words;
* neither exceeds that limit, and they differ within one span of at most 20% of the longer line's
  characters; or
* neither has over 14 characters, and their edit distance is at most 20% of the longer length.

Each key covers a large part of its line, so unrelated lines rarely share one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    ceil,
    concat,
    flatten,
    floor,
    greatest,
    left,
    lit,
    log,
    overlay,
    right,
    rtrim,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

_MAX_EDITED_WORDS = 3
_MIN_HALF_WORDS = 8
_HALF_STEP = 4
_RETAINED_FRACTION = 0.8
_RETAINED_SEGMENTS = 3
_TINY_LINE_MAX_CHARS = 14

# Up to this many words, a mid-line edit can leave both prefix and suffix too short for a key.
SHORT_LINE_MAX_WORDS = 2 * (_MIN_HALF_WORDS - 1) + _MAX_EDITED_WORDS


def half_line_keys(words: Column) -> Column:
    """Hash a prefix and a suffix of about half the words each. One edit cannot affect both.

    The longer line in a pair determines the half size, so keys are also emitted for the next size
    if a line with a few more words would use it.
    """

    def hash_prefix_and_suffix(n_words: Column, is_eligible: Column) -> Column:
        keys = [
            xxhash64(F.slice(words, start, n_words), start)
            for start in (lit(1), -n_words)
        ]
        return when(is_eligible, array(keys)).otherwise(array())

    half_size, next_half_size = (
        (floor((n_unedited + 1) / (2 * _HALF_STEP)) * _HALF_STEP).cast("int")
        for n_unedited in (size(words) - _MAX_EDITED_WORDS, size(words))
    )
    return concat(
        hash_prefix_and_suffix(half_size, half_size >= _MIN_HALF_WORDS),
        hash_prefix_and_suffix(
            next_half_size,
            (next_half_size >= _MIN_HALF_WORDS) & (next_half_size != half_size),
        ),
    )


def short_line_keys(line: Column) -> Column:
    """Return distinct hashes of a line and its word, substring and character deletion variants."""
    full_line_key = array(xxhash64(line))
    return array_distinct(
        concat(
            full_line_key,
            _word_deletion_keys(line),
            _substring_deletion_keys(line),
            _char_deletion_keys(line),
        )
    )


def _word_deletion_keys(line: Column) -> Column:
    def hash_without_word(word: Column, index: Column) -> Column:
        word_end = F.length(call_function("substring_index", line, lit(" "), index + 1))
        word_length = F.length(word)
        return xxhash64(
            rtrim(overlay(line, lit(""), word_end - word_length + 1, word_length + 1))
        )

    return when(
        line.contains(" "), transform(split(line, " "), hash_without_word)
    ).otherwise(array())


def _substring_deletion_keys(line: Column) -> Column:
    """Hash every split of a fixed number of equal-size segments between prefix and suffix.

    If two lines' common prefix and suffix together span one more segment than a key uses, at least
    one split matches. Segment sizes grow geometrically, and each line emits keys for every size
    that a potential match could use.
    """

    def get_segment_size(exponent: Column) -> Column:
        return floor(
            F.pow(1 / _RETAINED_FRACTION, exponent) / (_RETAINED_SEGMENTS + 1)
        ).cast("int")

    def hash_splits(segment_size: Column) -> Column:
        splits = [
            (segment_size * n, segment_size * (_RETAINED_SEGMENTS - n))
            for n in range(_RETAINED_SEGMENTS + 1)
        ]
        return array(
            [
                xxhash64(left(line, prefix_len), right(line, suffix_len))
                for prefix_len, suffix_len in splits
            ]
        )

    length = F.length(line)
    min_retained = ceil(
        greatest(length, lit(_TINY_LINE_MAX_CHARS + 1)) * _RETAINED_FRACTION - 1e-9
    )
    exponents = sequence(
        *(
            floor(log(1 / _RETAINED_FRACTION, n_retained + 1))
            for n_retained in (min_retained, length)
        )
    )
    segment_sizes = transform(exponents, get_segment_size)
    return when(
        min_retained <= length, flatten(transform(segment_sizes, hash_splits))
    ).otherwise(array())


def _char_deletion_keys(line: Column) -> Column:
    """Hash all variants of a very short line with up to 20% of its characters (at most two) deleted."""
    length = F.length(line)

    def generate_deletions(text: Column) -> Column:
        def delete_char(index: Column) -> Column:
            return concat(left(text, index), substr(text, index + 2))

        # The index past the last character yields the unchanged text.
        last_index = F.length(text)
        first_index = when(
            last_index - 1 >= length * _RETAINED_FRACTION - 1e-9, 0
        ).otherwise(last_index)
        return transform(sequence(first_index, last_index), delete_char)

    variants = flatten(transform(generate_deletions(line), generate_deletions))
    return when(length <= _TINY_LINE_MAX_CHARS, _hashes(variants)).otherwise(array())


def _hashes(texts: Column) -> Column:
    return transform(texts, lambda text: xxhash64(text))
