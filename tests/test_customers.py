from tests.support import make_book, day, index_by_key, make_raw_table, values
from tradecredit.operators import customers


def test_master_record_uses_latest_invoice(spark):
    book = make_book(
        spark,
        sales_orders=[
            {"order_id": 1, "customer_name": "NEW NAME"},
            {"order_id": 2, "customer_name": "OLD NAME"},
            {"order_id": 3, "customer_id": 2, "customer_name": None},
        ],
        installments=[
            {"order_id": 1, "billing_date": "2025-06-01"},
            {"order_id": 2},
            {"order_id": 3, "billing_date": None},
        ],
        sales_channels=[
            {
                "order_id": 1,
                "order_date": "2025-01-02",
                "payer_id": 7,
                "payer_channel": "TBD",
            },
            {"order_id": 1, "order_date": None, "payer_id": 9},
            {"order_id": 3, "payer_channel": "", "buyer_channel": "RETAIL"},
        ],
        name_aliases=[
            {"customer_name": "NEW NAME", "clean_name": name}
            for name in ("A", "B", None)
        ],
    )
    name_lookup_df = customers.build_clean_name_lookup(book.extract["name_aliases"])
    assert values(name_lookup_df) == [("NEW NAME", "B", 2)]
    master_df = customers.with_clean_names(book.master, name_lookup_df)
    columns = ("clean_name", "payer_id", "payer_channel", "buyer_channel")
    assert index_by_key(master_df, "customer_id", *columns) == {
        1: ("B", 7, "MISSING", "MISSING"),
        2: (None, 2, "", "RETAIL"),
    }


def test_country_of_risk_comes_from_direct_payer(spark):
    countries = {1: "ONE", 2: "TWO", 3: None, 4: "FOUR"}
    payers = {1: 2, 2: 4, 4: 3}
    party_defaults = {
        "inactive": False,
        "is_foreign": True,
        "founded_date": "1990-01-01",
    }
    graded = [{"proposal_no": 1, "grade": "A"}]
    ungraded = [{"proposal_no": 2, "grade": None}]
    book = make_book(
        spark,
        sales_orders=[{"order_id": n, "customer_id": n} for n in countries],
        installments=[
            {"order_id": n, "customer_country": name} for n, name in countries.items()
        ],
        sales_channels=[
            {"order_id": n, "payer_id": payer} for n, payer in payers.items()
        ],
        parties=[
            {"party_id": 1, **party_defaults, "credit_reviews": ungraded + graded * 2},
            {"party_id": 2, **party_defaults, "credit_reviews": ungraded},
            {
                "party_id": 3,
                **party_defaults,
                "credit_reviews": graded,
                "inactive": None,
            },
        ],
    )
    profiles_df = customers.customer_profiles(book.master, book.extract["parties"])
    assert values(profiles_df, "customer_id", "country", "founded_date") == [
        (1, "TWO", day("1990-01-01")),
        (2, "FOUR", None),
        (3, None, None),
        (4, "FOUR", None),
    ]


def test_economic_group_is_direct_parent_with_max_id(spark):
    child_parent_pairs = [(1, 2), (1, 3), (1, None), (4, 3), (3, 9), (None, 2)]
    links = [
        {"child_id": child, "parent_id": parent} for child, parent in child_parent_pairs
    ]
    book = make_book(
        spark,
        sales_orders=[{"customer_id": n} for n in (1, 1, 2, 3, 4, None)],
        party_links=[*links, {"child_id": 2, "parent_id": 8, "link_type": 1}],
    )
    groups_df = customers.economic_groups(book.extract["sales_orders"], book.owners)
    assert values(groups_df) == [(1, 3, 2), (2, 2, 1), (3, 9, 1), (4, 3, 2)]


def test_selects_min_raw_tax_id_per_party(spark):
    # These tax IDs are synthetic.
    raw_tax_ids = [(1, "2-k"), (1, " 9-9"), (1, "   "), (2, ""), (3, "none")]
    parties_df = make_raw_table(
        spark,
        "parties",
        [{"party_id": n, "tax_id": tax_id} for n, tax_id in raw_tax_ids],
    )
    assert values(customers.tax_ids(parties_df)) == [(1, "99"), (3, "")]


def test_invoice_deduplication_resolves_each_attribute_independently(spark):
    snapshots = [
        {
            "order_id": 1,
            "billing_date": "2024-01-01",
            "customer_name": "b",
            "origin": "A",
        },
        {
            "order_id": 1,
            "billing_date": "2024-12-31",
            "customer_name": "Z",
            "origin": "B",
        },
        {"order_id": 1, "billing_date": None},
    ]
    result_df = customers.deduplicate_invoice_attributes(
        make_raw_table(spark, "risk_snapshots", snapshots)
    )
    assert values(result_df) == [(1, 2024, "b", None, "B"), (1, None, None, None, None)]
