"""Turn raw documents into packed training sequences: filter, deduplicate, pack.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return a subset of their input rows with the schema unchanged. Every stage handles nulls,
duplicate rows and extra columns of any type, and returns an empty result for empty input.
Texts are scored and packed without truncation. Score thresholds are inclusive, and among identical
texts the document with the lowest id is kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tradecredit.llm.language_id import (
    UNDETERMINED,
    fit_language_profiles,
    with_languages,
)
from tradecredit.llm.near_dedup import drop_near_duplicates
from tradecredit.llm.packing import pack_pieces
from tradecredit.llm.queries import SEQUENCE_TOKENS, build_document_pieces, read_table
from tradecredit.llm.rule_ensemble import fit_rule_ensemble, with_quality_score
from tradecredit.runtime import materialize

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a dominant language, using profiles fitted on ``docs.lang``.

    Drops null texts and texts with no letters. If no profile can be fitted, all rows are kept.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs
    scored_df = with_languages(_nest_rows(docs), profiles)
    is_known = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return scored_df.filter(is_known).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score, using a rule ensemble fitted on their ``labels``.

    If no document is labelled, all rows are kept.
    """
    model = fit_rule_ensemble(docs, read_table(spark, sf_dir, "labels"))
    scored_df = with_quality_score(_nest_rows(docs), model)
    return scored_df.filter(col("quality_score") >= MIN_QUALITY_SCORE).select(
        "document.*"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (at least 80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence.

    Use ``packing.assemble_sequences`` if the trainer expects one row per sequence.
    """
    return pack_pieces(build_document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to ``text`` so operators cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"), "text")
