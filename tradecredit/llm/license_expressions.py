"""Evaluating SPDX licence expressions, such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0)``.

The value of an expression is how freely the text may be reused, from 0 to 1. ``OR`` offers a
choice, so the freer side counts; ``AND`` imposes both, so the stricter does.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"

# Score per licence family, from unconditional reuse through attribution and copyleft to no reuse.
PERMISSIVENESS = {
    "cc0": 1.0,
    "public-domain": 1.0,
    "unlicense": 1.0,
    "0bsd": 1.0,
    "apache": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "mit": 0.9,
    "zlib": 0.9,
    "cc-by": 0.8,
    "epl": 0.6,
    "lgpl": 0.6,
    "mpl": 0.6,
    "cc-by-sa": 0.4,
    "gfdl": 0.4,
    "gpl": 0.4,
    "agpl": 0.3,
    UNKNOWN: 0.2,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "proprietary": 0.0,
}

# A licence exception only adds permissions, so strong copyleft is scored as weak copyleft.
_PERMISSIVENESS_WITH_EXCEPTION = {
    "gpl": PERMISSIVENESS["lgpl"],
    "agpl": PERMISSIVENESS["lgpl"],
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """The licence families in an expression and its permissiveness score (``freedom``)."""

    families: frozenset[str]
    freedom: float


def get_license_family(identifier: str) -> str:
    """Return the longest family that is a hyphen-delimited prefix of a lowercase identifier."""
    name = identifier.rstrip("+") + "-"
    return max(
        (family for family in PERMISSIVENESS if name.startswith(f"{family}-")),
        key=len,
        default=UNKNOWN,
    )


def evaluate(text: str, start: int = 0) -> tuple[LicenseTerms, int]:
    """Evaluate the lowercase expression at ``start`` and return its terms and end offset.

    Parsing stops at the end of the line or at anything that cannot continue the expression, such
    as a closing comment delimiter. A malformed expression evaluates to unknown terms.
    """
    tokens = list(_tokenize(text, start))
    end = tokens[-1].end() if tokens else start
    try:
        return _value(_to_postfix([token[1] for token in tokens])), end
    except ValueError:
        return LicenseTerms(frozenset([UNKNOWN]), PERMISSIVENESS[UNKNOWN]), end


def _tokenize(text: str, position: int) -> Iterator[re.Match]:
    """Yield tokens while operands and operators alternate, stopping at an unmatched ``)``."""
    expects_operand, depth = True, 0
    while token := _TOKEN_PATTERN.match(text, position):
        follows_operand = token[1] in _PRECEDENCE or token[1] == ")"
        depth += (token[1] == "(") - (token[1] == ")")
        if follows_operand == expects_operand or depth < 0:
            return
        yield token
        expects_operand = token[1] in _PRECEDENCE or token[1] == "("
        position = token.end()


def _to_postfix(tokens: list[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    operator_stack = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            yield from iter(operator_stack.pop, "(")
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    if "(" in operator_stack:
        raise ValueError("a parenthesis is left open")
    yield from reversed(operator_stack)


def _value(postfix: Iterator[str]) -> LicenseTerms:
    stack: list[LicenseTerms | str] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
        elif len(stack) < 2:
            raise ValueError(f"{token} lacks an operand")
        else:
            stack[-2:] = [_combine_terms(token, *stack[-2:])]
    if not stack:
        raise ValueError("the expression is empty")
    return _resolve_terms(stack[0])


def _combine_terms(
    operator: str, left: LicenseTerms | str, right: LicenseTerms | str
) -> LicenseTerms:
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("with joins one licence and one exception")
        family = get_license_family(left)
        return LicenseTerms(
            frozenset([family]),
            _PERMISSIVENESS_WITH_EXCEPTION.get(family, PERMISSIVENESS[family]),
        )
    left = _resolve_terms(left)
    right = _resolve_terms(right)
    combine = max if operator == "or" else min
    return LicenseTerms(
        left.families | right.families, combine(left.freedom, right.freedom)
    )


def _resolve_terms(operand: LicenseTerms | str) -> LicenseTerms:
    if isinstance(operand, LicenseTerms):
        return operand
    family = get_license_family(operand)
    return LicenseTerms(frozenset([family]), PERMISSIVENESS[family])
