"""Queries that run each operator with production settings on a full table in a Parquet folder.

Queries that train a model hold out one fold of the documents, selected by a checksum of the id, so
that the output shows how the model performs on unseen text.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    floor,
    get,
    lit,
    lower,
    nvl,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from tradecredit.llm.embedding_dedup import PigeonholeJoin, find_embedding_duplicates
from tradecredit.llm.grouping import join_stored_summary, with_salt, salt_bitmask
from tradecredit.llm.kneser_ney import fit_kneser_ney
from tradecredit.llm.language_id import fit_language_profiles, with_languages
from tradecredit.llm.licenses import CORE_NOTICES, with_licenses
from tradecredit.llm.merge_dropout import PieceVocabulary, with_round_trip
from tradecredit.llm.near_dedup import NearDuplicateConfig, cluster_near_duplicates
from tradecredit.llm.packing import pack_pieces
from tradecredit.llm.ppm import fit_context_trie, with_code_length
from tradecredit.llm.quality_rules import apply_quality_rules
from tradecredit.llm.rule_ensemble import fit_rule_ensemble, with_quality_score
from tradecredit.llm.token_counts import load_counter, with_token_counts
from tradecredit.llm.token_pieces import tokenize_into_pieces
from tradecredit.llm.unigram import count_tokens, compute_unigram_scores
from tradecredit.llm.vector_codes import ProductQuantizer, compress_vectors
from tradecredit.llm.vectors import is_finite
from tradecredit.llm.whitening import fit_whitening, identity_error, with_whitened
from tradecredit.runtime import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
WHITENED_COMPONENTS = 32
# Scale and zero point used to quantize embeddings to integers before whitening.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def held_out(num_folds: int) -> Column:
    """Flag the documents in the one fold out of ``num_folds`` that is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds == 1).alias("held_out")


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for packing, with their token ``ids`` and a checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each ``build_document_pieces`` row, without token ids."""
    return pack_pieces(
        build_document_pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def perplexity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, per-language perplexity and quality filter result."""
    docs = read_table(spark, folder, "documents")
    scored = apply_quality_rules(docs, fit_kneser_ney(docs))
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_perplexity", "band_low", "band_high"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece under best-fit packing."""
    return build_packing_manifest(read_table(spark, folder, "documents"), tokenizer_dir)


def dropout_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with 10% BPE dropout and check that the ids decode to its text."""
    vocabulary = PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = with_round_trip(
        read_table(spark, folder, "documents"), vocabulary, dropout=0.1
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == nvl("text", lit(""))).alias("lossless"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses and permissiveness. ``base`` columns cover core notices."""
    scanned = with_licenses(read_table(spark, folder, "documents"))
    core_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*CORE_NOTICES)
    )
    return scanned.withColumn("core", core_notices).select(
        "doc_id",
        "n_words",
        size("core").cast("long").alias("n_base"),
        array_min("core.word").alias("first_word"),
        array_max("core.word").alias("last_word"),
        array_join(array_sort(array_distinct("core.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        col("freedom").alias("score"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline."""
    docs = read_table(spark, folder, "documents").select("doc_id", held_out(5), "text")
    ppm_model = fit_context_trie(docs.filter(~col("held_out")), fold_case=True)
    token_counts = count_tokens(docs, ~col("held_out"))
    ppm_scores = with_code_length(docs, ppm_model).select(
        "doc_id", "log10_probability", "bits_per_byte"
    )
    return (
        compute_unigram_scores(docs, token_counts)
        .join(ppm_scores, "doc_id")
        .select(
            *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
            col("unigram_score").alias("base_score"),
            col("log10_probability").alias("score"),
            "bits_per_byte",
        )
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate embeddings within each label, at a cosine similarity of at least 0.93."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), PigeonholeJoin(0.93)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language and all detected languages by descending share."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(3))
    profiles = fit_language_profiles(docs.filter(~col("held_out")))
    return with_languages(docs, profiles).select(
        "doc_id",
        "held_out",
        "lang_pred",
        col("lang_score").alias("score"),
        array_join("languages.lang", ",").alias("languages"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with rules trained on the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_rule_ensemble(
        docs, read_table(spark, folder, "labels").filter(~held_out(3))
    )
    return with_quality_score(docs, model).select(
        "doc_id",
        held_out(3),
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose two-word shingles have a Jaccard similarity of at least 80%."""
    config = NearDuplicateConfig(shingle_words=2, min_percent=80)
    return cluster_near_duplicates(read_table(spark, folder, "documents"), config)


def document_token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    vocab_file: str = PIECE_MODEL,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counter = load_counter(resolve_tokenizer_path(vocab_file, tokenizer_dir))
    return with_token_counts(read_table(spark, folder, "documents"), counter).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid embedding's whitened coordinate on each top component, numbered from 1.

    ``deviation`` is the embedding's exact squared distance from the mean, multiplied by the square
    of the vector count. It is null on 64-bit overflow.
    """

    def quantize(value: Column) -> Column:
        return when(
            is_finite(value), floor(value.cast("double") * GRID_STEPS) + GRID_ORIGIN
        )

    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened = with_whitened(vectors, model)

    n = lit(model.n).cast("long")
    sums = lit(model.sums.tolist()).cast("array<long>")
    scaled_diffs = zip_with("embedding", sums, lambda value, total: n * value - total)
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    explained_variance = lit(model.explained.tolist()).cast("array<double>")
    return (
        whitened.withColumn("deviation", deviation)
        .select("vec_id", "deviation", posexplode("whitened").alias("axis", "whitened"))
        .select(
            "vec_id",
            (col("axis") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(explained_variance, "axis").alias("explained"),
            lit(identity_error(whitened, model)).alias("identity_error"),
        )
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid embedding's 8-part PQ code, quantization error and total label error."""
    quantizer = ProductQuantizer(parts=8, entries=16, rounds=6, scale=4096)
    vectors = read_table(spark, folder, "embeddings")
    compressed = compress_vectors(vectors, quantizer, keep=("vec_id", "label"))
    serialized_codebooks = ",".join(map(str, compressed.codebooks.entries.ravel()))

    # Wrap the label in a struct to make the join key null-safe.
    codes = with_salt(compressed.codes.withColumn("group", struct("label")), "vec_id")
    label_errors = codes.groupBy("group").agg(
        F.sum("error").alias("label_error"), salt_bitmask()
    )
    return join_stored_summary(codes, materialize(label_errors), ["group"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
        "rescans",
    )
