"""Generate counterfactual sentences by substituting one identity term for another."""

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms within a tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

PASSAGE_WORDS = 250

# Overlong sentences are split into passages of at most PASSAGE_WORDS words.
_SENTENCE = re.compile(
    rf"(?:(?:_|[^\w.!?\n])*+[^\W_]++){{1,{PASSAGE_WORDS}}}|[^.!?\n]+"
)
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactual_pairs(
    text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased ``(sentence, counterfactual)`` pair for each identity term substitution in each sentence."""
    alternatives = {
        term: [other for other in group if other != term]
        for group in terms
        for term in group
    }
    for sentence in _SENTENCE.findall(text.lower()):
        for term in sorted(alternatives.keys() & _WORD.findall(sentence)):
            for replacement in alternatives[term]:
                yield sentence, _replace_word(sentence, term, replacement)


def _replace_word(sentence: str, old: str, new: str) -> str:
    return _WORD.sub(lambda match: new if match[0] == old else match[0], sentence)
