"""Pattern-based PII detection for e-mail addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from rankcast.llm.spans import find_all, let

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


class IdentifierType(NamedTuple):
    """A detection rule for one type of PII.

    ``hint`` is a cheap prefilter with no false negatives. ``identity`` normalises a match, or returns null if the
    match fails validation.
    """

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _validate_ipv4(value: Column) -> Column:
    return when(
        forall(split(value, "[.]"), lambda octet: octet.try_cast("int") <= 255), value
    )


def _extract_digits(value: Column, min_digits: int, max_digits: int) -> Column:
    return let(
        regexp_replace(value, "[^0-9]", ""),
        lambda d: when(length(d).between(min_digits, max_digits), d),
    )


def _validate_luhn(digits: Column) -> Column:
    def add_digit(checksum: Column, position: Column) -> Column:
        digit = substring(digits, -position, 1)
        doubled = translate(digit, "0123456789", "0246813579")
        return checksum + when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    return when(
        aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0, digits
    )


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching time linear and stack
# depth constant on long character runs.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lower,
    ),
    IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_digit,
        _validate_ipv4,
    ),
    IdentifierType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _has_digit,
        lambda value: let(_extract_digits(value, 14, 19), _validate_luhn),
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: _extract_digits(value, 10, 15),
    ),
)


def find_identifiers(text: Column, protected_terms: Sequence[str] = ()) -> Column:
    """Return a text's sorted PII spans ``start, priority, end, kind, entity``. Spans of different types may overlap.

    Each identifier type yields its leftmost non-overlapping matches, minus those that fail validation. ``priority`` is
    the type's index, and ``entity`` is a normalised value shared by all formats of the same address or number.

    Args:
        protected_terms: Additional words or phrases, such as names or diagnoses, to match case-insensitively and
            report as kind ``protected``.
    """
    id_types = list(IDENTIFIER_TYPES)
    if phrases := sorted(filter(None, protected_terms), key=len, reverse=True):
        pattern = f"(?iu)(?<!{TERM_CHARACTER})(?:{'|'.join(map(re.escape, phrases))})(?!{TERM_CHARACTER})"
        id_types.append(IdentifierType("protected", pattern, isnotnull, lower))
    return sort_array(
        concat(
            *(
                _find_spans(text, id_type, priority)
                for priority, id_type in enumerate(id_types)
            )
        )
    )


def _find_spans(text: Column, id_type: IdentifierType, priority: int) -> Column:
    def to_span(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            lit(priority).alias("priority"),
            match["end"].alias("end"),
            lit(id_type.name).alias("kind"),
            concat(lit(f"{id_type.name} "), id_type.identity(match["value"])).alias(
                "entity"
            ),
        )

    valid_spans = F.filter(
        transform(find_all(text, id_type.pattern), to_span),
        lambda span: span["entity"].isNotNull(),
    )
    return when(id_type.hint(text), valid_spans).otherwise(array())
