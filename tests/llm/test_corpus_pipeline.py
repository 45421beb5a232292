import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import table, values
from tradecredit.llm import queries
from tradecredit.llm.packing import assemble_sequences
from tradecredit.runtime import materialize

CLEAN_DOCS = {seed: prose(seed, 80 + seed) for seed in range(40)} | {
    41: prose(41, 100_000)
}
# Deliberately corrupted to fail the quality filter.
JUNK_DOCS = {seed: prose(seed, seed).replace(" ", "### ") for seed in range(100, 120)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: f"{CLEAN_DOCS[4]} vik"}
NON_ALPHABETIC_DOCS = {300: None, 301: "", 302: "12 34"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | NON_ALPHABETIC_DOCS).items(),
        (5, CLEAN_DOCS[5]),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    docs = with_conflicting_columns(
        docs, "lang_pred", "n_words", "quality_score", "document", "kept"
    )
    docs = docs.withColumn("meta", create_map(lit("lang"), "lang"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | JUNK_DOCS
        if doc_id % 4
    ]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, folder, monkeypatch
):
    stage_outputs = []

    def materialize_spy(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    pieces_df = corpus_pipeline.run(spark, folder)
    assert [values(df, "doc_id") for df in stage_outputs[:3]] == [
        sorted([5, *CLEAN_DOCS, *JUNK_DOCS, *DUPLICATE_DOCS]),
        sorted([5, *CLEAN_DOCS, *DUPLICATE_DOCS]),
        sorted(CLEAN_DOCS),
    ]
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(map(str, stage_outputs[2].collect())) <= set(
        map(str, source_df.collect())
    )
    assert values(pieces_df.filter("piece = 0"), "doc_id") == sorted(CLEAN_DOCS)

    tokens = {}
    for sequence in assemble_sequences(pieces_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= queries.SEQUENCE_TOKENS
        for piece in sequence.pieces:
            tokens[piece.doc_id, piece.piece] = ids[
                piece.offset : piece.offset + piece.length
            ]
    encode = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    ).encode
    assert [token for key in sorted(tokens) for token in tokens[key]] == [
        token
        for text in CLEAN_DOCS.values()
        for token in (*encode(text).ids, queries.END_OF_DOCUMENT_ID)
    ]


@pytest.mark.parametrize(
    ("texts", "kept"),
    [([], []), ([CLEAN_DOCS[1], CLEAN_DOCS[1], None], [0, 2])],
    ids=["no rows", "no lang"],
)
def test_only_removes_duplicates_without_training_data(spark, tmp_path, texts, kept):
    docs = documents(spark, texts, langs=[None] * len(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == kept
