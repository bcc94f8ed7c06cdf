"""Format and context features of PII candidates, used as input to the tree-based classifier."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    when,
)

from marginbook.llm.pii.patterns import (
    PII_KINDS,
    extract_digits,
    has_only_octets,
    passes_luhn,
)

# Exclusive upper bound on the integer feature values.
FEATURE_LEVELS = 64

# Keywords that typically precede each kind of PII.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reply|courriel|correo",
    "ip": "ip|ipv6|host|server|client|address|gateway",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto",
    "secret": "token|secret|key|password|passwd|bearer|auth",
}

# Preceding keywords and trailing units that suggest a number is not PII.
_NON_PII_PREFIXES = (
    "order|invoice|ticket|tracking|serial|isbn|sku|ref|version|release|build|section|commit|checksum|sha|md5|hash|"
    "dated?|total|price|population|install"
)
_NON_PII_SUFFIXES = "%|€|eur|usd|dollars|km|kg|bytes|people|units"

# Regex character classes whose occurrence counts are used as features.
_COUNTED_CHAR_CLASSES = (
    "0-9",
    "a-z",
    "A-Z",
    "g-zG-Z",
    ".",
    "-",
    " ",
    ":",
    "/",
    "_",
    "@",
    "(",
    r"\[",
)


def extract_candidate_features(match: Column) -> Column:
    """Return the feature vector of a match as an array of small integers."""
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    features = [
        *[kind == name for name in PII_KINDS],
        length(value),
        *[
            length(regexp_replace(value, f"[^{char_class}]+", ""))
            for char_class in _COUNTED_CHAR_CLASSES
        ],
        regexp_count(value, lit("[0-9]+")),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        value.rlike(r"^[+0]"),
        value.rlike(r"^(?:19|20)[0-9]{2}"),
        value.rlike(r"(?:\.|dot[\])] ?)[A-Za-z]{2,}$"),
        has_only_octets(value),
        (length(value) < FEATURE_LEVELS) & passes_luhn(extract_digits(value)),
        coalesce(
            *[
                when(kind == name, is_preceded_by(keywords))
                for name, keywords in _CONTEXT_KEYWORDS.items()
            ]
        ),
        is_preceded_by("|".join(_CONTEXT_KEYWORDS.values())),
        is_preceded_by(_NON_PII_PREFIXES),
        after.rlike(rf"(?iu)^ ?(?:{_NON_PII_SUFFIXES})(?![\p{{L}}%])"),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"\w[./:-]?\z"),
        after.rlike(r"^[./:-]?\w"),
    ]
    return array(
        *[least(feature.cast("int"), lit(FEATURE_LEVELS - 1)) for feature in features]
    )
