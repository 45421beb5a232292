import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import embeddings
from tests.support import index_by_key
from tradecredit.llm.stored_models import load_codebooks, load_whitening, save_model
from tradecredit.llm.vector_codes import ProductQuantizer, compress_vectors, with_codes
from tradecredit.llm.whitening import fit_whitening, with_whitened

FITTED, LATER = np.random.default_rng(6).normal(size=(2, 30, 4)).tolist()


@pytest.mark.parametrize("fitted", [FITTED, []], ids=["vectors", "no vectors"])
def test_loaded_whitening_model_matches_original_on_new_vectors(
    spark, tmp_path, fitted
):
    model = fit_whitening(embeddings(spark, fitted), 3)
    unseen_df = embeddings(spark, [*LATER, None])
    save_model(spark, model, f"{tmp_path}/model")
    loaded = load_whitening(spark, f"{tmp_path}/model")
    assert (loaded.n, loaded.explained.tolist()) == (
        len(fitted),
        model.explained.tolist(),
    )
    expected = index_by_key(with_whitened(unseen_df, model), "vec_id", "whitened")
    assert (
        index_by_key(with_whitened(unseen_df, loaded), "vec_id", "whitened") == expected
    )


def test_saved_codebooks_round_trip_and_are_never_overwritten(spark, tmp_path):
    vectors_df = embeddings(spark, FITTED)
    quantizer = ProductQuantizer(2, 5, 1, scale=100.5)
    codebooks, codes_df = compress_vectors(vectors_df, quantizer)
    save_model(spark, codebooks, f"{tmp_path}/model")
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, codebooks, f"{tmp_path}/model")
    loaded = load_codebooks(spark, f"{tmp_path}/model")
    columns = ("vec_id", "code", "error")
    assert loaded.quantizer == quantizer
    assert index_by_key(with_codes(vectors_df, loaded), *columns) == index_by_key(
        codes_df, *columns
    )


def test_loading_a_data_table_as_a_model_raises(spark, tmp_path):
    embeddings(spark, FITTED).write.parquet(f"{tmp_path}/vectors")
    with pytest.raises(ValueError, match="holds no model"):
        load_whitening(spark, f"{tmp_path}/vectors")
