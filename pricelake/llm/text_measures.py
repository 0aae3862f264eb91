"""Text metrics used by the quality rules, as column expressions over a text and its word array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.binding import let
from pricelake.llm.words import WORD_PATTERN

PHRASE_WORDS = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
_START_BITS = 31


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points in a text that match the regex character class ``char_class``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def lines_with_words(text: Column) -> Column:
    """Split a text on line feeds and return the non-blank lines."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(lines_with_words(text), _count_duplicates)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by phrases of ``PHRASE_WORDS`` words that occur more than once.

    Phrases are compared by hash first, then by their words to rule out hash collisions.
    """

    def decode_phrase(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_START_BITS - 1).cast("int")
        phrase = F.concat_ws(
            " ", *[words[start + offset] for offset in range(PHRASE_WORDS)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the hash and start position into one long, which sorts much faster than a struct.
        entries = F.transform(
            hashes,
            lambda phrase_hash, start: F.shiftleft(phrase_hash, _START_BITS) + start,
        )
        candidates = _find_duplicates(
            entries, lambda entry: F.shiftright(entry, _START_BITS)
        )
        starts = _find_duplicates(
            F.transform(candidates, decode_phrase), lambda x: x.phrase
        ).start
        covered_count = let(F.sort_array(starts), _count_covered_words)
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(covered_count)

    num_phrases = F.size(words) - PHRASE_WORDS + 1
    hashes, *shifted_slices = [
        F.slice(words, offset + 1, num_phrases) for offset in range(PHRASE_WORDS)
    ]
    for shifted in shifted_slices:
        hashes = F.zip_with(hashes, shifted, lambda acc, word: F.xxhash64(acc, word))
    return F.when(num_phrases < 2, 0).otherwise(let(hashes, count_from_hashes))


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
    "n_letters": lambda text, words: count_characters(text, r"\p{L}\p{M}"),
    "n_capitals": lambda text, words: count_characters(text, r"\p{Lu}"),
    "n_lines": lambda text, words: F.size(lines_with_words(text)),
    "n_dup_lines": lambda text, words: count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: count_repeated_words(words),
}


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values with a non-unique ``key``. Sorting by value must also sort by key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_value = F.get(sorted_values, index - 1)
            next_value = F.get(sorted_values, index + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(PHRASE_WORDS))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
    )
