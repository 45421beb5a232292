"""Tests for license detection. The notices are synthetic test data and do not license anything."""

import random
import re

import pytest

from tests.llm.support import (
    assert_matches_reference_sql,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import index_by_key, values
from tradecredit.llm import queries
from tradecredit.llm.license_expressions import PERMISSIVENESS, evaluate
from tradecredit.llm.licenses import NOTICES, with_licenses

FAMILIES = {
    "MIT": "mit",
    "GPL-2.0+": "gpl",
    "CC0-1.0": "cc0",
    "CC-BY-NC-4.0": "cc-by-nc",
}


@pytest.mark.parametrize(
    ("expression", "families", "freedom"),
    [
        ("mit", "mit", 0.9),
        ("mit or gpl-2.0+", "gpl mit", 0.9),
        ("mit and gpl-3.0-or-later", "gpl mit", 0.4),
        ("cc0-1.0 or mit and cc-by-nc-sa-4.0", "cc-by-nc cc0 mit", 1.0),
        ("(cc0-1.0 or mit) and cc-by-nc-4.0", "cc-by-nc cc0 mit", 0.1),
        ("mit and gpl-2.0 with classpath-exception-2.0", "gpl mit", 0.6),
        ("licenseref-own or agpl-3.0", "agpl unknown", 0.3),
        ("mit */ and gpl-2.0", "mit", 0.9),
        ("mit\nand gpl-2.0", "mit", 0.9),
        ("mit) is what applies", "mit", 0.9),
        ("(" * 5000 + "isc" + ")" * 5000, "isc", 0.9),
        ("(mit or isc", "unknown", 0.2),
        ("mit or", "unknown", 0.2),
        ("(mit or isc) with x", "unknown", 0.2),
        ("", "unknown", 0.2),
    ],
    ids=lambda value: str(value)[:30],
)
def test_evaluates_spdx_expressions(expression, families, freedom):
    assert evaluate(expression)[0] == (set(families.split()), freedom)


def test_phrases_match_whole_words_within_a_single_document(spark):
    expected = {
        "The MIT\n--License; mit license": [1, 3],
        "submit license, mit licenses, émit license, mit license": [],
        "cc cc by cc BY-NC": [1, 3, 3],
        "ends with apache": [],
        "license starts this": [],
        "": [],
        None: [],
        f"{prose(1, 200_000)} GNU General Public License": [200_000],
    }
    actual = index_by_key(
        with_licenses(documents(spark, expected)), "doc_id", "notices.word"
    )
    assert list(actual.values()) == list(expected.values())


def test_spdx_tags_override_notices_and_licenses_override_all_rights_reserved(spark):
    expected = {
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */ CC BY": (
            ["cc-by", "gpl", "mit"],
            0.9,
        ),
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: MPL-2.0": (
            ["mit", "mpl"],
            0.6,
        ),
        "an SPDX license identifier names a licence": ([], 0.5),
        "All rights reserved.": (["proprietary"], 0.0),
        "All rights reserved. See the BSD license.": (["bsd", "proprietary"], 0.9),
        "Licensed under CC BY-NC 4.0": (["cc-by", "cc-by-nc"], 0.1),
        None: ([], 0.5),
    }
    scanned_df = with_licenses(
        with_conflicting_columns(documents(spark, expected), "labels", "freedom")
    )
    assert list(
        index_by_key(scanned_df, "doc_id", "labels", "freedom").values()
    ) == list(expected.values())


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    duplicates_df = documents(spark, ["cc by"] * 2, [None, None])
    assert values(with_licenses(duplicates_df), "labels") == [["cc-by"]] * 2
    assert with_licenses(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    findings_df = queries.license_findings(spark, sample)
    assert_matches_reference_sql("core_notices", findings_df, sample)
    rows = values(findings_df.filter("n_base > 0"), "base_labels", "labels")
    assert rows and all(
        set(base.split(",")) <= set(labels.split(",")) for base, labels in rows
    )


def random_expression(rng: random.Random, depth: int) -> str:
    if not depth or rng.random() < 0.25:
        return rng.choice(list(FAMILIES)) + rng.choice(["", "", " WITH Some-exception"])
    left, right = (random_expression(rng, depth - 1) for _ in range(2))
    return rng.choice(["{}", "( {} )"]).format(
        f"{left} {rng.choice(['AND', 'OR'])} {right}"
    )


def reference_evaluate_expression(
    tokens: list[str], operators: tuple[str, ...] = ("OR", "AND")
) -> float:
    """Consume the leading expression from ``tokens`` in place and return its permissiveness."""
    if operators:
        operands = [reference_evaluate_expression(tokens, operators[1:])]
        while tokens[:1] == [operators[0]]:
            del tokens[0]
            operands.append(reference_evaluate_expression(tokens, operators[1:]))
        return max(operands) if operators[0] == "OR" else min(operands)
    token = tokens.pop(0)
    if token == "(":
        inner = reference_evaluate_expression(tokens)
        del tokens[0]
        return inner
    if tokens[:1] == ["WITH"]:
        del tokens[:2]
        return PERMISSIVENESS[FAMILIES[token].replace("gpl", "lgpl")]
    return PERMISSIVENESS[FAMILIES[token]]


def test_random_texts_match_reference_scanner_and_recursive_descent_parser(spark):
    rng, texts, expected = random.Random(6), [], []
    fragments = [*NOTICES, *" ".join(NOTICES).split()]
    for _ in range(300):
        expressions = [random_expression(rng, 3) for _ in range(rng.randrange(3))]
        body = rng.choice([" ", ", ", "\n"]).join(
            rng.choices(fragments, k=rng.randrange(12))
        )
        texts.append(
            body.title()
            + "".join(f"\nSPDX-License-Identifier: {expr}" for expr in expressions)
        )
        words = re.findall("[a-z0-9]+", texts[-1].lower())
        matches = [
            (position, label)
            for position in range(len(words))
            for phrase, label in NOTICES.items()
            if words[position:][: len(phrase.split())] == phrase.split()
        ]
        notice_labels = {label for _, label in matches}
        tag_labels = {
            FAMILIES[token]
            for token in " ".join(expressions).split()
            if token in FAMILIES
        }
        tag_scores = [
            reference_evaluate_expression(expr.split()) for expr in expressions
        ]
        notice_scores = [
            PERMISSIVENESS[label] for label in notice_labels if label != "proprietary"
        ]
        permissiveness = min(
            tag_scores or notice_scores or [0 if notice_labels else 0.5]
        )
        expected.append(
            (
                [position for position, _ in matches],
                sorted(notice_labels | tag_labels),
                permissiveness,
            )
        )
    scanned_df = with_licenses(documents(spark, texts))
    assert (
        list(
            index_by_key(
                scanned_df, "doc_id", "notices.word", "labels", "freedom"
            ).values()
        )
        == expected
    )
