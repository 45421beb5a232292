"""Word shingle sets for text similarity comparison."""

import numpy as np
import pyarrow as pa
import xxhash

from tradecredit.llm.arrays import lengths_to_offsets, splitmix64, row_sums
from tradecredit.llm.batches import iter_slices
from tradecredit.llm.words import TokenizedWords


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, plus offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """
    chunks = (
        _hash_shingles(TokenizedWords(texts[span], fold_case=True), width)
        for span in iter_slices(texts)
    )
    hashes, sizes = zip(*chunks)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))


def _hash_shingles(words: TokenizedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = words.vocabulary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    remaining = words.bounds[1:][words.text_of] - np.arange(len(hashes))
    is_start = remaining >= np.minimum(words.per_text, width)[words.text_of]
    shingles = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        shingles = splitmix64(
            shingles
            + np.where(remaining > shift, np.roll(hashes, -shift), np.uint64(0))
        )
    shingles = shingles[is_start]
    offsets = lengths_to_offsets(row_sums(is_start, words.bounds))

    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], row_sums(is_first[:-1], offsets)
