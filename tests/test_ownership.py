import random
from collections import Counter
from itertools import pairwise

from tests.support import POLICY, index_by_key, make_raw_table
from tradecredit.operators import customers, ownership, skew


def make_party_links(spark, edges, link_type=4):
    rows = [
        {"child_id": child, "parent_id": parent, "link_type": link_type}
        for child, parent in edges
    ]
    return make_raw_table(spark, "party_links", rows)


def find_root_parent(party, parents):
    path = [party]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    reaches_cycle = path[-1] in parents
    root = min(path[path.index(parents[path[-1]]) :]) if reaches_cycle else path[-1]
    return root, path.index(root), reaches_cycle


def test_ultimate_parents_match_reference_traversal(spark):
    rng = random.Random(4)
    ids = rng.sample(range(1000), 400)
    chain = ids[:150]
    cycle = ids[150:187]
    tail = ids[187:230]
    random_nodes = ids[230:]
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *pairwise([-1, *tail, cycle[5]]),
    ]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(250)]
    edges += [(2000, 2000), (2001, 2000), (2002, 2003), (2003, 2002)]
    parents = dict(sorted(edges))
    party_ids = {5000, *(party for edge in edges for party in edge)}
    traversals = {party: find_root_parent(party, parents) for party in party_ids}
    member_counts = Counter(root for root, _, _ in traversals.values())

    links = make_party_links(spark, [*edges, *edges[:20], (None, 7000), (7001, None)])
    links = links.union(make_party_links(spark, [(chain[-1], 7002)], link_type=1))
    parties = make_raw_table(spark, "parties", [{"party_id": 5000}] * 2)
    actual = ownership.ultimate_parents(parties, links, POLICY)
    assert index_by_key(
        actual, "party_id", "parent_id", "root_id", "hops", "reaches_ring", "members"
    ) == {
        party: (parents.get(party), *traversal, member_counts[traversal[0]])
        for party, traversal in traversals.items()
    }


def test_key_that_becomes_skewed_during_traversal_is_split(
    spark, configure, monkeypatch
):
    configure(skew.MAX_ROWS_PER_KEY_CONF, 20)
    detected_keys = []
    original_heavy_keys = skew.heavy_keys

    def spy_heavy_keys(rows, key):
        detected_keys.append(original_heavy_keys(rows, key))
        return detected_keys[-1]

    monkeypatch.setattr(skew, "heavy_keys", spy_heavy_keys)
    # No party has more than 10 direct children, but party 2 has 70 descendants.
    parents = (
        {n: n // 10 for n in range(100, 160)} | dict.fromkeys(range(10, 20), 2) | {2: 1}
    )
    parties = make_raw_table(spark, "parties", [{"party_id": 1}])
    actual = ownership.ultimate_parents(
        parties, make_party_links(spark, parents.items()), POLICY
    )
    assert index_by_key(actual, "party_id", "root_id", "hops", "reaches_ring") == {
        party: find_root_parent(party, parents) for party in (1, *parents)
    }
    assert [2] in detected_keys


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(6)
    ids = rng.sample(range(1000), 500)
    edges = [*pairwise(ids[:200]), *((ids[200], spoke) for spoke in ids[201:300])]
    edges += [(rng.choice(ids[300:]), rng.choice(ids[300:])) for _ in range(120)]
    # These tax IDs are synthetic.
    raw_tax_ids = {
        ids[0]: "1-k",
        2000: "1K",
        2001: "1.k",
        2002: "none",
        2003: "none",
        2004: None,
    }

    components = {
        party: {party}
        for party in {*raw_tax_ids, 3000, *(p for edge in edges for p in edge)}
    }
    for src, dst in [*edges, (ids[0], 2000), (2000, 2001)]:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    parties = make_raw_table(
        spark,
        "parties",
        [{"party_id": n, "tax_id": tax_id} for n, tax_id in raw_tax_ids.items()],
    )
    links = make_party_links(
        spark, [*edges, (3000, None), (None, None)], link_type=None
    )
    actual = ownership.find_connected_components(
        parties, links, customers.tax_ids(parties)
    )
    assert index_by_key(actual, "party_id", "cluster_id", "cluster_size") == {
        party: (min(members), len(members)) for party, members in components.items()
    }
