"""Language identification for multilingual documents (Lui et al., 2014).

Each document is modelled as a mixture in which every word is drawn from one language. A word's
likelihood in a language is computed from its byte n-grams. Expectation-maximisation estimates the
proportions of all trained languages, and a language is selected only if it improves the likelihood
by more than a penalty. There is no other limit on the number of languages per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tradecredit.llm.arrays import lengths_to_offsets, splitmix64, owners, row_sums
from tradecredit.llm.batches import (
    Columns,
    map_slices,
    iter_slices,
    with_computed_columns,
)
from tradecredit.llm.byte_grams import extract_grams, truncate_grams
from tradecredit.llm.words import TokenizedWords
from tradecredit.runtime import materialize

UNDETERMINED = "und"

_GRAM_WIDTHS = (1, 2, 3, 4)
_SMOOTHING = 1e-3
_SHARE_TOLERANCE = 1e-4
_MIN_LOG_RATIO = -12.0
_CELLS_PER_TASK = 4_000_000
# Work per chunk, measured as bytes of text times the number of languages.
_LOAD_CHUNK_SIZE = 1 << 24
_PREDICTION_SCHEMA = "lang_pred string, lang_score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of the hashed n-gram buckets, with one row per language, sorted by name."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def word_log_ratios(self, words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood per language, relative to its most likely language.

        N-grams of every width cover the same bytes, so the widths are averaged. Ratios are clipped
        from below so that a single outlier word cannot outweigh a whole sentence.
        """
        bucket_ids, offsets = _hash_ngrams_to_buckets(
            words, self.log_probabilities.shape[1]
        )
        sums = [
            row_sums(row[bucket_ids].sum(axis=0), offsets)
            for row in self.log_probabilities
        ]
        log_likelihoods = np.array(sums) / len(_GRAM_WIDTHS)
        return np.maximum(log_likelihoods - log_likelihoods.max(axis=0), _MIN_LOG_RATIO)


@dataclass(frozen=True)
class MixturePenalty:
    """The log-likelihood gain required to add a language to a document of n words.

    It is the sum of ``per_log_word * ln(1 + n)``, similar to the Bayesian information criterion,
    and ``per_word * n``, which stops scattered names and loanwords in a long text from being
    detected as another language.
    """

    per_log_word: float = 4.0
    per_word: float = 0.05

    def cost(self, n_words: np.ndarray) -> np.ndarray:
        return self.per_log_word * np.log1p(n_words) + self.per_word * n_words


@dataclass(frozen=True)
class _Bags:
    """Bags of words for a batch of documents, with each word's likelihood in every language."""

    likelihoods: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def only(self, doc_mask: np.ndarray) -> "_Bags":
        sizes = np.diff(self.bounds)
        word_indices = np.flatnonzero(np.repeat(doc_mask, sizes))
        likelihoods = self.likelihoods.take(word_indices, axis=1)
        return _Bags(
            likelihoods, self.counts[word_indices], lengths_to_offsets(sizes[doc_mask])
        )

    def fit(self, shares: np.ndarray) -> np.ndarray:
        """Run expectation-maximisation until each document's shares converge. Zeros stay zero."""
        shares, bags, active = (
            shares / shares.sum(axis=0),
            self,
            np.arange(shares.shape[1]),
        )
        while len(active):
            joint = bags._joint(shares[:, active])
            joint *= bags.counts / joint.sum(axis=0)
            expected = row_sums(joint, bags.bounds)
            expected /= expected.sum(axis=0)
            unconverged = (
                abs(expected - shares[:, active]).max(axis=0) > _SHARE_TOLERANCE
            )
            shares[:, active] = expected
            if not unconverged.all():
                bags = bags.only(unconverged)
                active = active[unconverged]
        return shares

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return row_sums(
            self.counts * np.log(self._joint(shares).sum(axis=0)), self.bounds
        )

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), np.diff(self.bounds), axis=1
        )


def fit_language_profiles(
    docs: DataFrame, buckets: int = 1 << 17, max_cells: int = 1 << 25
) -> LanguageProfiles:
    """Fit n-gram profiles on documents with a non-null ``lang``, ignoring words with no letters.

    Each language has ``buckets`` cells regardless of corpus size. To bound the broadcast size,
    ``ValueError`` is raised if the total exceeds ``max_cells``.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                name = language.as_py()
                totals[name] = totals.get(name, 0) + _count_ngrams_per_bucket(
                    TokenizedWords(texts), buckets
                )
                if len(totals) * buckets > _CELLS_PER_TASK:
                    yield from _flush_bucket_counts(totals)
        yield from _flush_bucket_counts(totals)

    labelled_df = docs.filter(col("lang").isNotNull()).select("text", "lang")
    partial_df = map_slices(
        labelled_df, "lang string, bucket int, grams long", count_ngrams
    )
    counts_df = materialize(
        partial_df.groupBy("lang", "bucket").agg(F.sum("grams").alias("grams"))
    )
    max_languages = max_cells // buckets
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: lower buckets or raise max_cells"
        )

    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    cells = counts_df.select(
        (lang_index * buckets + col("bucket")).alias("cell"), "grams"
    ).toArrow()
    table = np.zeros((len(languages), buckets), np.float32)
    table.ravel()[cells["cell"].to_numpy()] = cells["grams"].to_numpy()
    table *= (1 - _SMOOTHING) / table.sum(axis=1, keepdims=True)
    return LanguageProfiles(
        tuple(languages), np.log(table + np.float32(_SMOOTHING / buckets))
    )


def with_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: MixturePenalty = MixturePenalty(),
) -> DataFrame:
    """Add the ``languages``, ``lang_pred`` and ``lang_score`` columns.

    ``languages`` lists the detected languages by descending share of the words. ``lang_pred`` is
    the top language, with ties broken by name. ``lang_score`` is its share multiplied by its
    probability against the unselected languages. If the text is null or has no letters, or the
    profiles are empty, the result is ``und`` with score 0 and no languages.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(texts: pa.Array) -> Columns:
        predictions = {
            "lang_pred": [UNDETERMINED] * len(texts),
            "lang_score": [0.0] * len(texts),
            "languages": [[]] * len(texts),
        }
        for chunk in iter_slices(
            texts, _LOAD_CHUNK_SIZE // max(len(profiles_bc.value.languages), 1)
        ):
            for text_index, mixture, score in _estimate_language_mixtures(
                TokenizedWords(texts[chunk]), profiles_bc.value, penalty
            ):
                predictions["lang_pred"][chunk.start + text_index] = mixture[0][0]
                predictions["lang_score"][chunk.start + text_index] = score
                predictions["languages"][chunk.start + text_index] = mixture
        return predictions

    return with_computed_columns(docs, _PREDICTION_SCHEMA, predict, "text")


def _estimate_language_mixtures(
    words: TokenizedWords, profiles: LanguageProfiles, penalty: MixturePenalty
) -> Iterator[tuple[int, list[tuple[str, float]], float]]:
    """Yield the index, (language, share) pairs and score of each text that contains a letter."""
    vocabulary, has_letter = _get_distinct_words(words)
    ids, counts, offsets = words.bags(has_letter[words.ids])
    text_indices = np.flatnonzero(np.diff(offsets))
    if not (len(text_indices) and profiles.languages):
        return
    offsets = np.r_[offsets[text_indices], len(ids)]
    log_ratios = profiles.word_log_ratios(vocabulary).astype(np.float32)
    bags = _Bags(
        np.exp(log_ratios).take(ids, axis=1), counts.astype(np.float32), offsets
    )
    shares = _select_languages(bags, penalty)

    monolingual_ll = row_sums(log_ratios.take(ids, axis=1) * bags.counts, offsets)
    top_ll = np.take_along_axis(monolingual_ll, shares.argmax(axis=0)[None], axis=0)
    log_normalizer = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_ll - top_ll), initial=0.0
    )
    scores = shares.max(axis=0) * np.exp(-log_normalizer)
    for text_index, text_shares, score in zip(
        text_indices, shares.T.tolist(), scores.tolist()
    ):
        mixture = [
            (language, share)
            for language, share in zip(profiles.languages, text_shares)
            if share
        ]
        yield text_index, sorted(mixture, key=lambda item: (-item[1], item[0])), score


def _select_languages(bags: _Bags, penalty: MixturePenalty) -> np.ndarray:
    """Greedily add languages, by descending proportion, whose likelihood gain exceeds the penalty.

    The mixture of all languages is an upper bound on the likelihood of any subset, so the search
    stops early for a document once the remaining possible gain does not exceed the penalty.
    """
    proportions = bags.fit(np.ones((len(bags.likelihoods), len(bags.bounds) - 1)))
    rank = np.argsort(np.argsort(-proportions, axis=0, kind="stable"), axis=0)
    shares = (rank == 0).astype(float)
    best_ll = bags.log_likelihood(shares)
    upper_bound = bags.log_likelihood(proportions)
    cost = penalty.cost(row_sums(bags.counts, bags.bounds))
    for candidate_rank in range(1, len(shares)):
        can_improve = upper_bound - cost > best_ll
        if not can_improve.any():
            break
        active_bags = bags.only(can_improve)
        language_mask = (shares > 0) | (rank == candidate_rank)
        trial_shares = active_bags.fit(language_mask[:, can_improve].astype(float))
        trial_ll = active_bags.log_likelihood(trial_shares)
        is_better = trial_ll - cost[can_improve] > best_ll[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        shares[:, improved], best_ll[improved] = (
            trial_shares[:, is_better],
            trial_ll[is_better],
        )
    return shares


def _get_distinct_words(words: TokenizedWords) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, lowercased, and a mask of those that contain a letter."""
    vocabulary = words.vocabulary.cast(pa.large_string())
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return pc.utf8_lower(vocabulary), has_letter


def _hash_ngrams_to_buckets(
    words: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of every n-gram (one row per width) and the word offsets into the rows."""
    grams, offsets = extract_grams(words, max(_GRAM_WIDTHS), False)
    hashes = np.array(
        [
            splitmix64(truncate_grams(grams, width) << 3 | width)
            for width in _GRAM_WIDTHS
        ]
    )
    return (hashes >> np.uint64(32)).view(np.int64) * buckets >> 32, offsets


def _count_ngrams_per_bucket(words: TokenizedWords, buckets: int) -> np.ndarray:
    vocabulary, has_letter = _get_distinct_words(words)
    bucket_ids, offsets = _hash_ngrams_to_buckets(vocabulary, buckets)
    weights = (np.bincount(words.ids) * has_letter)[owners(offsets)]
    return sum(np.bincount(row, weights, buckets) for row in bucket_ids).astype(
        np.int64
    )


def _flush_bucket_counts(totals: dict[str, np.ndarray]) -> Iterator[Columns]:
    while totals:
        language, counts = totals.popitem()
        nonzero = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(nonzero)),
            "bucket": nonzero,
            "grams": counts[nonzero],
        }
