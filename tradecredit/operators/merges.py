"""Merge strategies: insert, upsert, update and refresh. Each returns the full merged table.

Source keys must be unique; stored tables validate this. Key columns listed in ``nullable`` use
null-safe equality, so rows with null keys are merged rather than duplicated. Other keys use plain
equality, which lets Spark reuse the existing partitioning.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tradecredit.functions.sql import all_of, with_columns


def merge_insert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    nullable: Collection[str] = (),
) -> DataFrame:
    """Insert source rows with new keys and leave existing rows unchanged."""
    return target.unionByName(anti_join(source, target, keys, nullable))


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    nullable: Collection[str] = (),
) -> DataFrame:
    """Replace matched rows and insert unmatched source rows. Nothing is deleted."""
    return anti_join(target, source, keys, nullable).unionByName(source)


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    when: str = "true",
    nullable: Collection[str] = (),
) -> DataFrame:
    """Overwrite ``columns``, even with nulls, on matched rows that satisfy ``when``."""
    columns = list(columns)
    should_update = f"_in_source AND ({when})"
    update_exprs = {
        name: f"IF({should_update}, _other_{name}, {name}) AS {name}"
        for name in columns
    }
    joined = target.join(
        _prefix_other_columns(source, [*keys, *columns]),
        _join_condition(keys, nullable),
        "left",
    )
    return joined.selectExpr(*(update_exprs.get(name, name) for name in target.columns))


def merge_refresh(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    nullable: Collection[str] = (),
) -> DataFrame:
    """Insert source rows with new keys and update only ``columns`` on matched rows."""
    existing = with_columns(target, _in_target="true")
    changes = _prefix_other_columns(source, target.columns)
    use_source_when = dict.fromkeys(target.columns, "_in_target IS NULL")
    use_source_when |= dict.fromkeys(columns, "_in_source")
    return existing.join(changes, _join_condition(keys, nullable), "full").selectExpr(
        *(
            f"IF({condition}, _other_{name}, {name}) AS {name}"
            for name, condition in use_source_when.items()
        )
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nullable: Collection[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``."""
    return left.join(
        _prefix_other_columns(right, keys), _join_condition(keys, nullable), "left_anti"
    )


def _prefix_other_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.selectExpr(
        *(f"{name} AS _other_{name}" for name in columns), "true AS _in_source"
    )


def _join_condition(keys: Sequence[str], nullable: Collection[str]) -> Column:
    return expr(
        all_of(
            f"{key} {'<=>' if key in nullable else '='} _other_{key}" for key in keys
        )
    )
