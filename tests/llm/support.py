"""Test helpers and small corpora. All texts defined here are synthetic."""

import math
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_tables_equal
from tradecredit.llm.definitions import definition
from tradecredit.llm.gram_model import GramModel, ShardLayout

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ÉTÉ été  中文 😀 \x00  end ",
    "one two three one two three\n\n\none two three one two three\n \n \nOne",
    "<|endoftext|> it's  <s> ▁ 12,5%",
    "a" * 300 + " " * 200 + "thethethe" * 30,
]

# Invalid in a table of four-dimensional vectors.
INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    *([1.0, value, 2.0, 3.0] for value in (None, math.nan, math.inf, -math.inf)),
]

LAYOUTS = {
    "one shard": ShardLayout(),
    "small shards, few scores broadcast": ShardLayout(
        shard_rows=40, broadcast_grams=30
    ),
}

_SYLLABLES = {
    "north": ["sk", "jor", "dal", "vik", "heim", "ska", "by"],
    "south": ["la", "mi", "ño", "que", "ro", "ta", "lu"],
    "east": ["да", "ни", "ко", "ст", "ва", "ру", "ле"],
    "west": ["gw", "ydd", "ff", "wy", "ch", "aeth", "dd"],
    "isles": ["κα", "λη", "μέ", "ρα", "το", "πο", "σι"],
    "steppe": ["öz", "gür", "üş", "çe", "tür", "kö", "zü"],
}


def prose(seed: int, n_words: int = 120, language: str = "north") -> str:
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    words = (
        rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    langs: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame. ``ids`` defaults to sequential ids starting at 0."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            ["north"] * len(texts) if langs is None else langs, pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def embeddings(
    spark: SparkSession,
    vectors: list[list[float] | None],
    ids: list[int | None] | None = None,
) -> DataFrame:
    """Build an unlabelled embeddings DataFrame. ``ids`` defaults to sequential ids from 0."""
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "label": pa.nulls(len(vectors), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in (*names, "`odd.name`"))
    )


def next_byte_scores(model: GramModel, contexts: Iterable[bytes]) -> list[list[float]]:
    """Score all 256 possible next bytes for each context. Assumes a single-corpus model."""
    corpus = model.entries.first().corpus
    grams = [
        int.from_bytes(context) << 8 | byte
        for context in contexts
        for byte in range(256)
    ]
    query_table = pa.table({"corpus": [corpus] * len(grams), "gram": grams})
    scored_df = model.score_grams(
        model.entries.sparkSession.createDataFrame(query_table)
    )
    scores = dict(scored_df.select("gram", "score").collect())
    return [
        [scores[gram] for gram in grams[n : n + 256]] for n in range(0, len(grams), 256)
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_reference_sql(name: str, df: DataFrame, data_dir: str) -> None:
    """Assert that ``df`` matches the named reference query on every column the query returns."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(definition(name)).to_arrow_table()
    assert_tables_equal(df.select(*expected.column_names).toArrow(), expected)
