"""Parse formatted conversations to verify that no turn or loss-masked character was lost."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct, when

from tradecredit.llm.batches import Columns, map_slices, with_computed_columns
from tradecredit.llm.chat import MarkedTemplate
from tradecredit.runtime import materialize

_METRICS_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)
_PART_COLUMNS = ("text", "spans", "rewrites_history")
_ROWS_PER_BATCH = 10_000


def audit_conversations(
    parts: DataFrame, template: MarkedTemplate = MarkedTemplate()
) -> DataFrame:
    """Compute per-conversation metrics from only the texts and spans of ``format_conversations``.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Single-part
    conversations are hashed without a shuffle. Hashing depends on order, so the parts of a
    multi-part conversation are shuffled to one task and streamed through it one at a time.

    A null ``conv_id`` is treated like any other ID. A conversation with no trained text gets the
    hash of the empty string. Other columns are ignored, and an empty input returns no rows.
    """
    is_single_part = size("spans") == col("n_turns")
    deferred_part = when(~is_single_part, struct(*_PART_COLUMNS, "first_turn")).alias(
        "waiting"
    )
    tagged_df = parts.select("conv_id", "n_turns", *_PART_COLUMNS, deferred_part)
    single_part_cols = (
        when(is_single_part, col(name)).alias(name) for name in _PART_COLUMNS
    )
    audited_df = with_computed_columns(
        tagged_df,
        _METRICS_SCHEMA,
        partial(_audit_single_part, template),
        *single_part_cols,
    )
    audited_df = materialize(audited_df.drop("text", "spans"))

    multi_part_df = audited_df.filter("waiting IS NOT NULL").select(
        "waiting.*", "conv_id"
    )
    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    schema = f"conv_id {dict(parts.dtypes)['conv_id']}, {_METRICS_SCHEMA}"
    multi_part_metrics_df = map_slices(
        sorted_df, schema, partial(_audit_multi_part, template)
    )
    return (
        audited_df.filter("waiting IS NULL")
        .drop("waiting")
        .unionByName(multi_part_metrics_df)
    )


def _audit_single_part(template: MarkedTemplate, *columns: pa.Array) -> Columns:
    """Audit each part as a complete conversation, treating a null part as having no turns."""
    parts = pa.record_batch(list(columns), _PART_COLUMNS).to_pylist()
    return _columns(
        [_compute_metrics(template, [part] if part["spans"] else []) for part in parts]
    )


def _audit_multi_part(
    template: MarkedTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        {"conv_id": conv_id, **_compute_metrics(template, conv_parts)}
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield _columns(chunk)


def _columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _compute_metrics(template: MarkedTemplate, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    metrics = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            metrics["n_turns"] += 1
        for span in filter(itemgetter("loss"), part["spans"]):
            text = template.unescape(
                part["text"][span["text_start"] : span["text_end"]]
            )
            loss_hash.update(text.encode())
            metrics["loss_chars"] += len(text)
        metrics["formatted_chars"] += len(part["text"])
        metrics["rewrites_history"] |= part["rewrites_history"]
    return metrics | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
