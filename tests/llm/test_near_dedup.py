import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.support import (
    assert_matches_reference_sql,
    documents,
    reference_components,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import index_by_key, values
from tradecredit.llm import near_dedup, queries
from tradecredit.llm.arrays import lengths_to_offsets, splitmix64
from tradecredit.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tradecredit.llm.set_sketch import SetSketch

SKETCH = SetSketch()


def registers(*sets: range) -> np.ndarray:
    elements = splitmix64(
        np.concatenate([np.array(members, np.int64) for members in sets])
    )
    return SKETCH.registers(
        elements, lengths_to_offsets(np.array([len(members) for members in sets]))
    )


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(text, fold_case=True)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_merged_sketches_equal_the_sketch_of_the_union():
    left, right, union, singleton, empty = registers(
        range(700), range(500, 9000), range(9000), range(1), range(0)
    )
    assert np.array_equal(SKETCH.merge(left, right), union)
    assert np.array_equal(SKETCH.merge(singleton, left), left)
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    ("start", "size", "similarity"), [(10, 90, 0.8), (0, 72, 0.8), (60, 60, 0.25)]
)
def test_joint_estimate_and_band_collision_rate_track_jaccard_similarity(
    start, size, similarity
):
    offsets = range(0, 400_000, 1000)
    left = registers(*(range(offset, offset + 90) for offset in offsets))
    right = registers(
        *(range(offset + start, offset + start + size) for offset in offsets)
    )
    estimates = SKETCH.similarity(
        (left > right).sum(axis=1), (left < right).sum(axis=1), 90, size
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.min() > SKETCH.lowest_estimate(similarity)
    band_matches = (
        (left == right).reshape(-1, SKETCH.bands, SKETCH.band_size).all(axis=2)
    )
    assert band_matches.mean() == pytest.approx(similarity**SKETCH.band_size, abs=0.02)


def test_similarity_estimate_maximizes_likelihood():
    num_higher, num_lower, u, v = 70, 20, 0.58, 0.42
    grid = np.linspace(0, v / u, 100_000, endpoint=False)
    equal_term = (SKETCH.size - num_higher - num_lower) * np.log(grid + 1e-12)
    log_likelihood = (
        num_higher * np.log(u - v * grid)
        + num_lower * np.log(v - u * grid)
        + equal_term
    )
    expected = grid[log_likelihood.argmax()]
    assert SKETCH.similarity(num_higher, num_lower, 58, 42) == pytest.approx(
        expected, abs=1e-4
    )


def test_clusters_match_brute_force_for_many_documents_near_the_threshold(spark):
    base_text = prose(1, 150)
    shared_prefix = prose(2, 60)
    texts = [mutate_text(base_text, 2 + seed % 9, seed) for seed in range(150)]
    texts += [
        f"{shared_prefix} {prose(seed, 5 + seed % 9)}" for seed in range(100, 160)
    ]
    chain_words = prose(3, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [texts[7].upper()] * 20
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, 2) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_components(range(len(texts)), edges)
    assert 20 < len(set(component_ids.values())) < 200

    clusters_df = cluster_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(2, chunk_rows=16)
    )
    assert index_by_key(
        clusters_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == {
        n: (len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in component_ids
    }


def test_candidates_of_a_skewed_representative_are_verified_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 8)
    texts_df = documents(spark, [prose(1)] * 400).select("doc_id", "text")
    sketch_col = lit(registers(range(100)).tobytes()).alias("registers")
    sketches_df = texts_df.select("doc_id", lit(100).alias("n_shingles"), sketch_col)
    candidates_df = texts_df.filter("doc_id > 0").selectExpr(
        "doc_id", "doc_id DIV 400 AS leader"
    )
    edges_df = near_dedup._link_to_representatives(
        candidates_df, sketches_df, texts_df, NearDuplicateConfig(chunk_rows=10)
    )
    partition_counts = values(edges_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_counts) == 399
    assert max(partition_counts) < 200


def test_handles_edge_case_texts_and_the_exact_threshold(spark):
    long_text = prose(5, 200_000)
    expected = [
        (None, 0, 0),
        (None, 0, 1),
        (" \n", 0, 2),
        ("Two words", 1, 3),
        ("two\tWORDS ", 1, 3),
        ("É", 1, 5),
        ("é", 1, 6),
        ("a b c d e f g h", 4, 7),
        ("a b c d e f g h i", 5, 7),
        ("p q r s t u v", 3, 9),
        ("p q r s t u v w", 4, 10),
        (long_text, len(shingles(long_text, 5)), 11),
        (long_text + " x", len(shingles(long_text, 5)) + 1, 11),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row[0] for row in expected]), "kept", "band", "salt"
    )
    actual = index_by_key(
        cluster_near_duplicates(docs), "doc_id", "n_shingles", "component_id"
    )
    assert list(actual.values()) == [row[1:] for row in expected]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [prose(1), prose(1), mutate_text(prose(1), 1, 1), prose(2), None, prose(1)]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, 5, 7, 8, 9, None]), "kept", "n_rows"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [5, 8, 9, None]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(
        "document_classes", queries.document_classes(spark, sample), sample
    )


def test_sample_deduplication_matches_brute_force_with_five_word_shingles(
    spark, sample
):
    shingle_sets = {
        row["doc_id"]: shingles(row["text"], 5)
        for row in read_sample_rows(sample, "documents")
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    deduplicated_df = drop_near_duplicates(
        queries.read_table(spark, sample, "documents")
    )
    assert len(edges) > 50
    assert values(deduplicated_df, "doc_id") == sorted(
        set(reference_components(shingle_sets, edges).values())
    )
