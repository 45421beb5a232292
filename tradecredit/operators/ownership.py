"""Multi-hop traversal of party relationships, beyond the single hop used for economic groups.

Both algorithms multiply the distance covered on each pass, so the number of passes is logarithmic
in the longest chain. Each step is materialized to shared storage to keep query plans short. Paths
converge on the roots of large holdings as they advance, so every join detects skewed keys again.
"""

from pyspark.sql import DataFrame

from tradecredit.functions.sql import aggregate, with_columns, union_all
from tradecredit.operators.customers import (
    resolve_direct_owners,
    filter_ownership_links,
)
from tradecredit.operators.skew import skew_left_join, with_group_totals
from tradecredit.policy import Policy
from tradecredit.runtime import materialize

_JUMPS_PER_PASS = 3


def ultimate_parents(
    parties: DataFrame, party_links: DataFrame, policy: Policy
) -> DataFrame:
    """Return each party's ultimate parent, the hops to it, and the number of parties sharing it.

    If an ownership chain reaches a cycle, the lowest id in the cycle is used as the root.
    """
    owners = resolve_direct_owners(party_links, policy)
    roots = _find_roots(owners)
    cyclic = roots.filter("reaches_ring")
    if not cyclic.isEmpty():
        # Hop counts include full loops of a cycle, so break each cycle at its root and recompute.
        recomputed = _find_roots(
            cyclic.filter("party_id != root_id").select("party_id", "parent_id")
        )
        roots = union_all(
            [
                roots.filter("NOT reaches_ring"),
                with_columns(cyclic.filter("party_id = root_id"), hops="0L"),
                with_columns(recomputed, reaches_ring="true"),
            ]
        )
    all_parties = _get_all_party_ids(
        parties, filter_ownership_links(party_links, policy)
    )
    hierarchy = all_parties.join(roots, "party_id", "left").selectExpr(
        "party_id",
        "parent_id",
        "coalesce(root_id, party_id) AS root_id",
        "int(coalesce(hops, 0)) AS hops",
        "coalesce(reaches_ring, false) AS reaches_ring",
    )
    return with_group_totals(materialize(hierarchy), ["root_id"], members="count(*)")


def find_connected_components(
    parties: DataFrame, party_links: DataFrame, tax_ids: DataFrame
) -> DataFrame:
    """Assign each party to a connected component, using links and shared tax ids as edges.

    Each pass contracts every party into its lowest neighbour and relabels the remaining edges with
    the contracted ids. A component's ``cluster_id`` is its lowest party id.
    """
    # Connect customers that share a tax id to the lowest id among them rather than pairwise.
    tax_id_groups = with_group_totals(
        tax_ids.filter("tax_id != ''"), ["tax_id"], first="min(customer_id)"
    )
    edges = _deduplicate_edges(
        party_links.selectExpr("child_id AS one", "parent_id AS other").unionByName(
            tax_id_groups.selectExpr("customer_id AS one", "first AS other")
        )
    )
    root_mappings = []
    while not edges.isEmpty():
        roots = _find_roots(
            aggregate(edges, ["one AS party_id"], parent_id="min(other)")
        )
        relabelled = materialize(_follow(edges, "one", roots))
        edges = _deduplicate_edges(_follow(relabelled, "other", roots))
        root_mappings.append(roots)

    components = with_columns(
        _get_all_party_ids(parties, party_links), cluster_id="party_id"
    )
    for roots in root_mappings:
        components = _follow(materialize(components), "cluster_id", roots)
    return with_group_totals(
        materialize(components), ["cluster_id"], cluster_size="count(*)"
    )


def _get_all_party_ids(parties: DataFrame, links: DataFrame) -> DataFrame:
    linked_ids = links.selectExpr("explode(array(child_id, parent_id)) AS party_id")
    return (
        parties.select("party_id")
        .union(linked_ids)
        .filter("party_id IS NOT NULL")
        .distinct()
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges without self-loops, from higher id (``one``) to lower (``other``)."""
    oriented = edges.filter("one != other").selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )
    return materialize(oriented.distinct())


def _follow(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` of a materialized DataFrame with their root ids."""
    id_mapping = roots.selectExpr(f"party_id AS {column}", "root_id")
    remapped = with_columns(
        skew_left_join(df, id_mapping, [column]),
        **{column: f"coalesce(root_id, {column})"},
    )
    return remapped.selectExpr(*df.columns)


def _find_roots(parents: DataFrame) -> DataFrame:
    """Follow each party's single ``parent_id`` link until it reaches a root or a cycle."""
    paths = materialize(
        parents.selectExpr(
            "party_id",
            "parent_id",
            "parent_id AS root_id",
            "1L AS hops",
            "parent_id AS lowest",
            "false AS reaches_ring",
            "false AS done",
        )
    )
    while not paths.filter("NOT done").isEmpty():
        next_paths = paths.selectExpr(
            "party_id AS root_id",
            "struct(root_id, hops, lowest, reaches_ring, done) AS next",
        )
        active_paths = _pointer_jump(
            skew_left_join(paths.filter("NOT done"), next_paths, ["root_id"])
        )
        for _ in range(_JUMPS_PER_PASS - 1):
            active_paths = _pointer_jump(
                skew_left_join(materialize(active_paths), next_paths, ["root_id"])
            )
        paths = materialize(paths.filter("done").unionByName(active_paths))
    return paths.drop("lowest", "done")


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each path with the ``next`` path, which starts at its endpoint.

    If both have the same lowest id, the combined path visits that id twice. It has therefore
    completed a cycle, and that id is the lowest in the cycle.
    """
    is_finished = "done OR next IS NULL"
    closes_cycle = "next.lowest = lowest"
    return with_columns(
        paths,
        root_id=f"IF({is_finished}, root_id, IF({closes_cycle}, lowest, next.root_id))",
        hops=f"IF({is_finished}, hops, hops + next.hops)",
        lowest=f"IF({is_finished}, lowest, least(lowest, next.lowest))",
        reaches_ring=f"IF({is_finished}, reaches_ring, next.reaches_ring OR {closes_cycle})",
        done=f"{is_finished} OR next.done OR {closes_cycle}",
    ).drop("next")
