"""Customer master data: identities, payers and group membership."""

from pyspark.sql import DataFrame

from tradecredit.functions.sql import aggregate, with_columns, max_row_per_key, literal
from tradecredit.functions.text import normalize_tax_id
from tradecredit.operators.ledger import KEPT
from tradecredit.operators.skew import heavy_keys, skew_left_join, with_group_totals
from tradecredit.policy import Policy

# Placeholders for an unknown channel in the sales history and in the master record, respectively.
_UNDECIDED_CHANNEL = "TBD"
_MISSING_CHANNEL = "MISSING"

LATEST_RECORD_COLUMNS = ("last_invoice", "last_kept")
MASTER_VALUE_COLUMNS = (
    *("order_id", "billing_date", "customer_name", "clean_name"),
    *(
        "customer_country",
        "destination_country",
        "payer_id",
        "payer_channel",
        "buyer_channel",
    ),
)


def build_clean_name_lookup(name_aliases: DataFrame) -> DataFrame:
    """Map each spelling to one clean name. ``candidates`` above 1 indicates conflicting aliases."""
    return aggregate(
        name_aliases.filter("customer_name IS NOT NULL"),
        ["customer_name"],
        clean_name="max(clean_name)",
        candidates="count(DISTINCT clean_name)",
    )


def deduplicate_invoice_attributes(risk_snapshots: DataFrame) -> DataFrame:
    """Keep one name, destination and origin per invoice and billing year, as snapshots may differ."""
    return aggregate(
        risk_snapshots,
        ["order_id", "year(billing_date) AS billing_year"],
        customer_name="max(customer_name)",
        destination_country="max(destination_country)",
        origin="max(origin)",
    )


def get_latest_channels(sales_channels: DataFrame) -> DataFrame:
    """Return the latest payer and sales channels for each order."""
    return max_row_per_key(
        sales_channels.filter("order_id IS NOT NULL"),
        ["order_id"],
        ["order_date", "payer_id", "payer_name", "payer_channel", "buyer_channel"],
    )


def customer_master(screened: DataFrame, channels: DataFrame) -> DataFrame:
    """Build one record per customer from its latest invoice's name, countries, payer and channels.

    All screened receivables are used, including those excluded from the ledger. ``ledger_name`` is
    the customer's name on its latest order that is included in the ledger.
    """
    return with_channels(
        extract_last_invoices(get_latest_customer_records(screened)), channels
    )


def get_latest_customer_records(screened: DataFrame) -> DataFrame:
    """Return each customer's latest invoice and latest ledger order (``LATEST_RECORD_COLUMNS``)."""
    invoice_fields = (
        "billing_date, order_id, customer_country, destination_country, customer_name"
    )
    return aggregate(
        screened.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        last_invoice=f"max(struct({invoice_fields}))",
        last_kept=f"max(struct(order_id, customer_name)) FILTER (WHERE outcome = {literal(KEPT)})",
    )


def extract_last_invoices(latest_records: DataFrame) -> DataFrame:
    """Flatten the output of ``get_latest_customer_records`` into ``customer_master`` columns."""
    ledger_name = "last_kept.customer_name AS ledger_name"
    return latest_records.selectExpr("customer_id", "last_invoice.*", ledger_name)


def with_channels(invoices: DataFrame, channels: DataFrame) -> DataFrame:
    """Add each invoice's payer (defaulting to its customer) and sales channels."""
    undecided = literal(_UNDECIDED_CHANNEL)
    missing = literal(_MISSING_CHANNEL)
    return invoices.join(channels, "order_id", "left").selectExpr(
        *invoices.columns,
        "coalesce(payer_id, customer_id) AS payer_id",
        f"coalesce(nullif(payer_channel, {undecided}), {missing}) AS payer_channel",
        f"coalesce(nullif(buyer_channel, {undecided}), {missing}) AS buyer_channel",
    )


def with_clean_names(master: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Add ``clean_name`` by exact name match against the output of ``build_clean_name_lookup``."""
    return skew_left_join(
        master, name_lookup.select("customer_name", "clean_name"), ["customer_name"]
    )


def build_master_records(master: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Build the published master records: each customer's ``MASTER_VALUE_COLUMNS``."""
    return with_clean_names(master, build_clean_name_lookup(name_aliases)).select(
        "customer_id", *MASTER_VALUE_COLUMNS
    )


def with_payer_country(master: DataFrame) -> DataFrame:
    """Add the ``country`` of risk: the payer's country if known, otherwise the customer's."""
    payers = master.selectExpr("customer_id AS payer_id", "customer_country AS country")
    joined = skew_left_join(master, payers, ["payer_id"])
    return with_columns(joined, country="coalesce(country, customer_country)")


def identities(master: DataFrame) -> DataFrame:
    """Return each customer's ledger name and country of risk."""
    with_country = with_payer_country(master)
    return with_country.selectExpr(
        "customer_id", "ledger_name AS customer_name", "country"
    )


def customer_profiles(master: DataFrame, parties: DataFrame) -> DataFrame:
    """Return each customer's country of risk, founding date and registration date.

    The dates are populated only for active foreign parties with a graded credit review.
    """
    has_graded_review = "exists(credit_reviews, review -> review.grade IS NOT NULL)"
    dates = aggregate(
        parties.filter(f"NOT inactive AND is_foreign AND {has_graded_review}"),
        ["party_id AS customer_id"],
        founded_date="max(founded_date)",
        registered_date="max(registered_date)",
    )
    countries = with_payer_country(master).select("customer_id", "payer_id", "country")
    return countries.join(dates, "customer_id", "left")


def tax_ids(parties: DataFrame) -> DataFrame:
    """Return one normalized tax id per party, which identifies it across markets."""
    return aggregate(
        parties.filter("trim(tax_id) != ''"),
        ["party_id AS customer_id"],
        tax_id=normalize_tax_id("min(tax_id)"),
    )


def filter_ownership_links(party_links: DataFrame, policy: Policy) -> DataFrame:
    """Filter to ownership links that have both a child and a parent."""
    is_ownership = f"link_type = {policy.ledger.ownership_link_type}"
    return party_links.filter(
        f"{is_ownership} AND child_id IS NOT NULL AND parent_id IS NOT NULL"
    )


def resolve_direct_owners(party_links: DataFrame, policy: Policy) -> DataFrame:
    """Return one ``parent_id`` per owned ``party_id``, taking the highest id if there are several."""
    links = filter_ownership_links(party_links, policy)
    return aggregate(links, ["child_id AS party_id"], parent_id="max(parent_id)")


def with_group_id(df: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``group_id``: the customer's direct owner, or the customer itself."""
    groups = owners.selectExpr("party_id AS customer_id", "parent_id AS group_id")
    joined = df.join(groups, "customer_id", "left")
    return with_columns(joined, group_id="coalesce(group_id, customer_id)")


def economic_groups(sales_orders: DataFrame, owners: DataFrame) -> DataFrame:
    """Return every customer with its group and the number of customers in that group."""
    customers = (
        sales_orders.filter("customer_id IS NOT NULL").select("customer_id").distinct()
    )
    heavy_groups = heavy_keys(owners, "parent_id")
    return with_group_totals(
        with_group_id(customers, owners), ["group_id"], heavy_groups, members="count(*)"
    )
