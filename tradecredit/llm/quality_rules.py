"""Quality filters for short documents, repetitive text and per-language perplexity outliers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, percentile

from tradecredit.llm.gram_model import GramModel
from tradecredit.llm.kneser_ney import language_key, with_log_probability
from tradecredit.llm.text_statistics import STATISTICS, STATISTICS_SCHEMA, measure_texts
from tradecredit.runtime import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    ``band_width`` is how far the perplexity bounds extend beyond the quartiles, in interquartile
    ranges (IQR). The IQR of the log perplexity is floored at ``min_range``, so that a large number
    of duplicates with identical scores cannot collapse the bounds around that score.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    band_width: float = 2.0
    min_range: float = 0.25


def apply_quality_rules(
    docs: DataFrame, model: GramModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, statistics, perplexity, bounds and ``kept`` for each input row.

    ``log_perplexity`` is the log10 perplexity per word, counting the end of the text as a word.
    ``base_failed`` flags too few words or too much repetition, which includes null or empty texts.
    The remaining documents determine their language's bounds and are ``kept`` if they fall within
    them (inclusive). Higher perplexity indicates noise and lower perplexity indicates boilerplate.
    Documents without ``lang`` share one set of bounds. Other input columns are ignored.
    """
    texts = docs.select("doc_id", "lang", "text")
    text_stats = with_log_probability(texts, model, {STATISTICS_SCHEMA: measure_texts})
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    derived_columns = {
        "base_failed": base_failed,
        "language": language_key(),
        "log_perplexity": -col("log10_probability") / (col("n_words") + 1),
    }
    scored = materialize(text_stats.withColumns(derived_columns))
    bounds = materialize(
        _compute_perplexity_bounds(scored.filter(~col("base_failed")), rules)
    )
    in_bounds = col("log_perplexity").between(col("band_low"), col("band_high"))
    return scored.join(bounds, "language", "left").select(
        "doc_id",
        "lang",
        *STATISTICS,
        "log_perplexity",
        "band_low",
        "band_high",
        "base_failed",
        (~col("base_failed") & in_bounds).alias("kept"),
    )


def _compute_perplexity_bounds(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute IQR outlier bounds (Tukey's fences) on each language's log perplexity.

    Unlike fixed percentiles, these bounds reject nothing in a corpus without outliers. Binning
    values to about 0.1% leaves a few thousand bins, so the quartiles need only bounded memory.
    """
    bin_value = expm1(F.round(log1p("log_perplexity"), 3)).alias("level")
    histogram = scored.groupBy("language", bin_value).count()
    quartiles = histogram.groupBy("language").agg(
        percentile("level", [0.25, 0.75], col("count")).alias("quartiles")
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = rules.band_width * greatest(q3 - q1, lit(rules.min_range))
    return quartiles.select(
        "language", (q1 - margin).alias("band_low"), (q3 + margin).alias("band_high")
    )
