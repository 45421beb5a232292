"""Parse numbers and identifiers from manually entered text."""

from collections.abc import Sequence

from tradecredit.functions.sql import all_of, literal

# An optional sign and ASCII digits with at most one decimal point; no exponent or digit separators.
_PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_decimal(text: str, data_type: str) -> str:
    """Parse text as a number, ignoring surrounding spaces; null unless it is a plain decimal.

    A value that overflows ``data_type`` raises an error so that it is not silently left out of sums.
    """
    is_valid = f"trim({text}) RLIKE {literal(_PLAIN_NUMBER)}"
    overflow_error = (
        f"raise_error(concat('number too large for {data_type}: ', {text}))"
    )
    return f"IF({is_valid}, coalesce(try_cast(trim({text}) AS {data_type}), {overflow_error}), NULL)"


def parse_comma_decimal(text: str, ignored_char: str, data_type: str) -> str:
    """Apply ``parse_decimal`` to text with a decimal comma, after removing ``ignored_char``."""
    return parse_decimal(
        f"replace(replace({text}, {literal(ignored_char)}), ',', '.')", data_type
    )


def normalize_tax_id(text: str) -> str:
    """Strip words and punctuation from a tax ID, keeping its digits and trailing check letter K."""
    cleaned = f"upper(regexp_replace({text}, '[^0-9kK]', ''))"
    return f"regexp_replace({cleaned}, 'K+([0-9])', '$1')"


def is_third_party(name: str, internal_prefixes: Sequence[str]) -> str:
    """Check that a customer name is not null and is not one of the exporter's own companies."""
    prefix_checks = (
        f"NOT startswith({name}, {literal(prefix)})" for prefix in internal_prefixes
    )
    return all_of([f"{name} IS NOT NULL", *prefix_checks])
