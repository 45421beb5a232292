import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tradecredit.llm.gram_shards import assign_shards

SHARD_ROWS = 2000


@pytest.mark.parametrize(("order", "context"), [(5, b"e "), (7, b"the ")])
def test_splits_skewed_context_and_colocates_grams_with_their_contexts(
    spark, order, context
):
    rng = random.Random(0)
    grams = {
        rng.randbytes(2) + context + bytes([rng.randrange(40)]) for _ in range(9000)
    }
    grams |= {bytes(rng.choices(b"abcde ", k=order)) for _ in range(1000)}
    entries = {gram[start:] for gram in grams for start in range(order)}
    query_grams = [*sorted(grams)[::2], b"\0\0" + context + b"?", b"z" * order]
    columns = {
        "corpus": [7] * (len(entries) + len(query_grams)),
        "gram": [int.from_bytes(gram) for gram in (*entries, *query_grams)],
        "width": [*map(len, entries), *[None] * len(query_grams)],
    }
    sharded_rows = assign_shards(
        spark.createDataFrame(pa.table(columns)), order, SHARD_ROWS
    ).collect()

    assert sum(gram[:-1].endswith(context) for gram in entries) > 7 * SHARD_ROWS
    assert max(Counter(row.shard for row in sharded_rows).values()) < 2 * SHARD_ROWS
    query_shards = [
        (row.gram.to_bytes(order), row.shard)
        for row in sharded_rows
        if row.width is None
    ]
    assert sorted(gram for gram, _ in query_shards) == sorted(query_grams)

    context_counts = Counter(gram[:-1] for gram in entries)
    shard_counts = defaultdict(Counter)
    for row in sharded_rows:
        if row.width:
            shard_counts[row.shard][row.gram.to_bytes(row.width)[:-1]] += 1
    for gram, shard in query_shards:
        assert all(
            shard_counts[shard][gram[start:-1]] == context_counts[gram[start:-1]]
            for start in range(order)
        )
