"""Regex patterns for PII detection: strict ones for high-confidence matches and loose ones for candidate generation.

Quantifiers are possessive and matches start only at the beginning of a run of matching characters, which keeps matching
time linear and stack depth constant on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from marginbook.llm.arrays import bind_once, prefix_scan, total

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

CONTEXT_CHARS = 24


@dataclass(frozen=True)
class PiiPattern:
    """A regex and validator that detect one kind of PII.

    Attributes:
        kind: The kind of PII detected.
        regex: The pattern whose leftmost non-overlapping matches become spans.
        is_valid: An additional predicate that the matched text must satisfy.
    """

    kind: str
    regex: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def extract_digits(value: Column) -> Column:
    """Remove everything but ASCII digits from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits ends in a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return total(transform(split(reverse(digits), ""), luhn_term)) % 10 == 0


def has_only_octets(value: Column) -> Column:
    """Return whether every number in a string is at most 255."""
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_card_number(value: Column) -> Column:
    return length(extract_digits(value)).between(13, 19) & passes_luhn(
        extract_digits(value)
    )


# An email address may also start mid-run, immediately after the previous match.
HIGH_CONFIDENCE_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiPattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", has_only_octets),
    PiiPattern("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
)

# A phone number match stops before an IP address that follows it.
CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?(?:@|\[at\]|\(at\)) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
    ),
    PiiPattern("ip", r"(?<![\w.])[0-9]++(?:(?:\.|\[\.\])[0-9]++){2,}+"),
    PiiPattern("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,}+"),
    PiiPattern("card", r"[0-9](?:[ .-]?[0-9]){11,}+"),
    PiiPattern(
        "phone",
        r"[+(0-9](?:(?![.)]? [0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?!\.?[0-9]))[ ()./-]{0,2}+[0-9]){6,}+",
    ),
    PiiPattern("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    PiiPattern("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?"),
    PiiPattern("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"),
)


def find_matches(text: Column, patterns: tuple[PiiPattern, ...]) -> Column:
    """Return the valid matches of all patterns, ordered by pattern and then by position.

    Each match has ``start`` and ``end`` offsets in code points, a ``kind``, a ``value``, and the context ``before`` and
    ``after`` it, which is truncated at adjacent matches of the same pattern.
    """

    def match_all(text: Column, has_at_sign: Column, has_digit: Column) -> Column:
        # Most texts contain neither an at sign nor a digit, so they skip pattern matching entirely.
        results = [
            when(
                has_at_sign if p.kind == "email" else has_digit, _match_pattern(text, p)
            )
            for p in patterns
        ]
        return flatten(F.filter(array(*results), lambda matches: matches.isNotNull()))

    def prefilter_and_match(text: Column) -> Column:
        return bind_once(
            match_all, text, text.rlike(r"[@\[(](?:(?<=@)|at)"), text.rlike("[0-9]")
        )

    return bind_once(prefilter_and_match, text)


def _match_pattern(text: Column, pattern: PiiPattern) -> Column:
    """Return the valid matches of one pattern, or null if its regex does not match.

    Offsets are computed as the cumulative lengths of the matches and the gaps between them.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(get(values, i))).alias("start"),
                end.alias("end"),
                lit(pattern.kind).alias("kind"),
                get(values, i).alias("value"),
                right(get(gaps, i), lit(CONTEXT_CHARS)).alias("before"),
                left(get(gaps, i + 1), lit(CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        matches = transform(prefix_scan(offset_deltas, lambda a, b: a + b), build_match)
        return F.filter(matches, lambda match: pattern.is_valid(match["value"]))

    def locate_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind_once(locate_matches, values, split(text, pattern.regex)),
        )

    return bind_once(locate_if_matched, regexp_extract_all(text, lit(pattern.regex), 0))
