"""An exact word-level unigram model, used as a baseline for stronger language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words,
which would be hot keys in a join, are broadcast and scored map-side; all others are joined.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tradecredit.llm.arrays import lengths_to_offsets, list_array, row_sums
from tradecredit.llm.batches import Columns, map_slices, with_computed_columns
from tradecredit.llm.byte_grams import filter_most_frequent
from tradecredit.llm.grouping import join_summary, with_salt, salt_bitmask
from tradecredit.llm.words import TokenizedWords
from tradecredit.runtime import materialize

_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, rare array<struct<word: binary, times: long>>"


def count_tokens(docs: DataFrame, train_filter: Column) -> DataFrame:
    """Materialize each ``word`` with its total count (``seen``) and training count (``learned``).

    Training rows are those where ``train_filter`` is true. Tokens are ASCII-lowercased words plus
    one EOS token per text, represented by the empty word. A null text has only the EOS token.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = TokenizedWords(batch["text"], fold_case=True)
            is_train = batch["learn"].to_numpy(zero_copy_only=False)
            train_counts = np.bincount(
                words.ids[is_train[words.text_of]], minlength=len(words.vocabulary)
            )
            yield {
                "word": words.vocabulary,
                "seen": np.bincount(words.ids),
                "learned": train_counts,
            }
            yield {"word": [b""], "seen": [len(is_train)], "learned": [is_train.sum()]}

    texts_df = docs.select("text", coalesce(train_filter, lit(False)).alias("learn"))
    partial_df = map_slices(
        texts_df, "word binary, seen long, learned long", count_partition
    )
    sums = (F.sum(name).alias(name) for name in ("seen", "learned"))
    return materialize(partial_df.groupBy("word").agg(*sums))


def compute_unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    smoothing: float = 0.5,
    max_broadcast_words: int = 200_000,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``unigram_score``.

    The score is the sum of ``log10((c + s) / (N + s * (V + 1)))`` over a text's tokens. Given the
    ``counts`` from ``count_tokens``, c is the token's training count, N the total number of training
    tokens, and V the training vocabulary size; s is ``smoothing``. A token is known if c > 0.
    """
    train_tokens, vocab_size, eos_count = counts.agg(
        coalesce(F.sum("learned"), lit(0)),
        count_if(col("learned") > 0),
        coalesce(F.max(when(length("word") == 0, col("learned"))), lit(0)),
    ).first()
    frequent_counts = (
        filter_most_frequent(counts, "seen", max_broadcast_words).drop("seen").toArrow()
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        frequent_counts.combine_chunks()
    )

    def score_batch(texts: pa.Array) -> Columns:
        return _score_frequent_words(
            TokenizedWords(texts, fold_case=True),
            broadcast_counts.value,
            eos_count,
            smoothing,
        )

    packed_df = docs.select(struct("*").dropFields("text").alias("document"), "text")
    partial_df = with_computed_columns(
        packed_df, _PARTIAL_SCORES_SCHEMA, score_batch, "text"
    ).drop("text")
    # Ids may be duplicated or null, so add a surrogate key and materialize to keep it stable.
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id())
    )

    # Salt the join to avoid skew: a word that is rare in the counts may occur in most of these texts.
    rare_df = with_salt(partial_df.select("row", inline("rare")), "row")
    lookup_df = rare_df.groupBy("word").agg(salt_bitmask()).join(counts, "word", "left")
    rare_df = join_summary(rare_df, lookup_df, ["word"])
    train_count = coalesce("learned", lit(0))
    # Sum as decimals so the result does not depend on row order.
    log_counts = (col("times") * log10(train_count + smoothing)).cast("decimal(28, 12)")
    rare_scores_df = rare_df.groupBy("row").agg(
        F.sum(when(train_count > 0, col("times"))).alias("rare_known"),
        F.sum(log_counts).cast("double").alias("rare_log_counts"),
    )
    log_total = float(np.log10(train_tokens + smoothing * (vocab_size + 1)))
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    score_cols = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + zeroifnull("rare_known"),
        "train_tokens": lit(train_tokens).cast("long"),
        "unigram_score": log_counts - col("n_tokens") * log_total,
    }
    passthrough_cols = {
        name: col("document")[name] for name in docs.drop("text", *score_cols).columns
    }
    columns = (
        column.alias(name) for name, column in (passthrough_cols | score_cols).items()
    )
    return partial_df.join(rare_scores_df, "row", "left").select(*columns)


def _score_frequent_words(
    words: TokenizedWords, frequent_counts: pa.Table, eos_count: int, smoothing: float
) -> Columns:
    """Score each text's EOS token and frequent words, and collect its rare words for the join."""
    frequent_words = frequent_counts["word"].cast(pa.large_binary())
    indices = pc.index_in(words.vocabulary, value_set=frequent_words)
    ids, term_freqs, offsets = words.bags()
    train_counts = (
        frequent_counts["learned"].take(indices).fill_null(-1).to_numpy()[ids]
    )
    is_rare = train_counts < 0
    log_counts = term_freqs * np.log10(np.where(is_rare, 1, train_counts + smoothing))
    rare_words = pa.StructArray.from_arrays(
        [words.vocabulary.take(ids[is_rare]), term_freqs[is_rare]], ["word", "times"]
    )
    return {
        "n_tokens": words.per_text + 1,
        "n_known": row_sums(term_freqs * (train_counts > 0), offsets) + (eos_count > 0),
        "log_counts": row_sums(log_counts, offsets) + np.log10(eos_count + smoothing),
        "rare": list_array(rare_words, lengths_to_offsets(row_sums(is_rare, offsets))),
    }
