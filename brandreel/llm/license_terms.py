"""Restriction scores for license families and evaluation of SPDX license expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Score per license family, from near 0 (almost no conditions) to 1 (no permission granted).
RESTRICTION_SCORES = {
    "public-domain": 0.1,
    "mit": 0.2,
    "bsd": 0.2,
    "isc": 0.2,
    "apache": 0.25,
    "cc-by": 0.3,
    "mpl": 0.5,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.75,
    "cc-by-nc": 0.85,
    "cc-by-nd": 0.85,
    "unknown": 0.9,
    "reserved": 1.0,
}
# These exceptions allow use in differently licensed works, capping the score at weak copyleft.
LINKING_EXCEPTIONS = re.compile(
    "(autoconf|bison|classpath|font|gcc|libtool|llvm)-exception"
)

_FAMILIES = {name: name for name in RESTRICTION_SCORES} | {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "0bsd": "bsd",
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class LicenseTerms(NamedTuple):
    """The licenses a user must accept, and the restriction score of the strictest one."""

    restriction: float
    licenses: tuple[str, ...]


class LicenseExpression(NamedTuple):
    """An evaluated expression: its license families, least restrictive terms and end offset."""

    families: tuple[str, ...]
    terms: LicenseTerms
    end: int


def get_license_family(identifier: str) -> str:
    """Return the license family of a lowercase SPDX identifier by longest prefix match."""
    parts = identifier.rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:length]) for length in range(len(parts), 0, -1))
    return next(
        (_FAMILIES[prefix] for prefix in prefixes if prefix in _FAMILIES), "unknown"
    )


def evaluate_expression(text: str, start: int = 0) -> LicenseExpression:
    """Evaluate the license expression at offset `start`, reading at most to the end of the line.

    WITH binds tighter than AND, and AND tighter than OR. OR picks the less restrictive operand,
    breaking ties by name; AND requires both; WITH caps the score if given a linking exception.
    Raises ValueError if the expression is malformed.
    """
    tokens = list(_tokenize(text, start))
    families: set[str] = set()

    def resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        families.add(get_license_family(operand))
        return LicenseTerms(RESTRICTION_SCORES[get_license_family(operand)], (operand,))

    stack: list[str | LicenseTerms] = []
    for token in _to_postfix(token for token, _ in tokens):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            if isinstance(left, LicenseTerms) or isinstance(right, LicenseTerms):
                raise ValueError("WITH joins one licence and one exception.")
            max_restriction = (
                RESTRICTION_SCORES["lgpl"] if LINKING_EXCEPTIONS.match(right) else 1.0
            )
            stack.append(
                LicenseTerms(
                    min(resolve_terms(left).restriction, max_restriction),
                    (f"{left} with {right}",),
                )
            )
        else:
            looser, stricter = sorted([resolve_terms(left), resolve_terms(right)])
            all_licenses = tuple(sorted({*looser.licenses, *stricter.licenses}))
            stack.append(
                looser
                if token == "or"
                else LicenseTerms(stricter.restriction, all_licenses)
            )
    terms = resolve_terms(stack.pop())
    return LicenseExpression(tuple(sorted(families)), terms, tokens[-1][1])


def _tokenize(text: str, position: int) -> Iterator[tuple[str, int]]:
    """Yield (token, end offset) while operands and operators alternate, ignoring trailing prose."""
    expects_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1].lower(), match.end()
        follows_operand = token in _PRECEDENCE or token == ")"
        if follows_operand == expects_operand or (token == ")" and not depth):
            break
        depth += (token == "(") - (token == ")")
        expects_operand = token in _PRECEDENCE or token == "("
        yield token, position
    if expects_operand or depth:
        raise ValueError("The licence expression is incomplete.")


def _to_postfix(tokens: Iterator[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order with Dijkstra's shunting-yard algorithm."""
    operator_stack: list[str] = []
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
    yield from reversed(operator_stack)
