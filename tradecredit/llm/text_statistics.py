"""Per-document word, character and repetition counts used to assess text quality."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tradecredit.llm.arrays import owners, row_sums
from tradecredit.llm.batches import Columns, with_computed_columns
from tradecredit.llm.words import TokenizedWords, byte_class

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "n_distinct_words": "different words, case counting",
    "top_word_count": "occurrences of the most frequent word",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_upper": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_stops": "full stops, commas, colons and semicolons",
    "n_exclamations": "exclamation and question marks",
}
STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)

_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_upper": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.,:;]"),
    "n_exclamations": byte_class(rb"[!?]"),
}
_NOT_LINE_FEED = byte_class(rb"[^\n]")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the exact counts described in ``STATISTICS``. All are 0 for a null or blank text."""
    return with_computed_columns(docs, STATISTICS_SCHEMA, measure_texts, "text")


def measure_texts(texts: pa.Array) -> Columns:
    """Compute the ``STATISTICS`` columns for one batch of texts."""
    words = TokenizedWords(texts)
    text_byte_keys = owners(words.byte_bounds) << 8 | words.data
    byte_counts = np.bincount(text_byte_keys, minlength=256 * len(texts)).reshape(
        -1, 256
    )
    _, word_counts, bag_offsets = words.bags()
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, owners(bag_offsets), word_counts)

    lines = TokenizedWords(texts, _NOT_LINE_FEED)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    n_lines = row_sums(has_words, lines.bounds)
    return {
        "n_words": words.per_text,
        "n_distinct_words": np.diff(bag_offsets),
        "top_word_count": top_counts,
        "n_repeat_words": row_sums(_flag_repeated_trigram_words(words), words.bounds),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.diff(lines.bags(has_words)[2]),
        **{
            name: byte_counts[:, mask].sum(axis=1)
            for name, mask in _CHARACTER_CLASSES.items()
        },
    }


def _flag_repeated_trigram_words(words: TokenizedWords) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(words.text_of[:-2] == words.text_of[2:])
    vocab_size = len(words.vocabulary)
    ngram_ids = words.text_of[starts] * vocab_size + words.ids[starts]
    for shift in (1, 2):
        ngram_ids = pd.factorize(ngram_ids * vocab_size + words.ids[starts + shift])[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for shift in range(3):
        is_repeated[repeated_starts + shift] = True
    return is_repeated
