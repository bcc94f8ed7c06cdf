"""Synthetic training examples for an unlabelled corpus: fake PII and hard negatives embedded in corpus excerpts."""

import json
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from marginbook.llm.arrays import bind_once
from marginbook.llm.corpus import bounded_sample, sanitized_text
from marginbook.llm.pii.patterns import CONTEXT_CHARS
from marginbook.sources.workspace import staged

# Each placeholder in a format string is replaced with a random character from its alphabet.
_PLACEHOLDERS = {
    "#": digits,
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

# Each template is (PII kind or None for a hard negative, context prefixes, value formats).
_TEMPLATES = (
    (
        "email",
        ["", "email: ", "write to "],
        ["?????.??????@??????.com", "????##@????.??.??", "?????? @ ?????.org"],
    ),
    (
        "email",
        ["", "contact "],
        [
            "????? [at] ?????? [dot] com",
            "????.????(at)?????.de",
            "??????[at]????[dot]net",
        ],
    ),
    (
        None,
        ["", "install "],
        ["??????@#.##.#", "????@latest", "????? @ ##", "?????? @??????", "????@#x"],
    ),
    (
        "ip",
        ["", "host ", "IP: "],
        [
            "1##.##.#.1##",
            "##.1##.##.##",
            "1##[.]##[.]##[.]#",
            "2001:db8:%%%%::%%%:%%%%",
        ],
    ),
    (
        "ip",
        ["", "client "],
        [
            "%%%#:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "fe80::%%%%:%%%:%%%%:%%%%",
            "2%%%:%%%::#",
        ],
    ),
    (
        None,
        ["", "version ", "build "],
        ["#.##.#", "#.#.#", "##.#.1####.3##", "#.#.#.#.##", "1#:3#:0#", "#:2#:4#"],
    ),
    (
        "card",
        ["card ", "Visa: ", "card no. "],
        ["4### #### #### ####", "5###-####-####-####", "4###############"],
    ),
    (
        "card",
        ["", "amex "],
        ["4###.####.####.####", "37## ###### #####", "5### #### #### ####"],
    ),
    (
        None,
        ["", "order ", "tracking no. "],
        ["################", "############", "####################", "#########"],
    ),
    (
        None,
        ["", "ISBN ", "serial "],
        ["978-#-###-#####-#", "978##########", "###-#######-#######", "##########"],
    ),
    (
        "phone",
        ["", "call ", "Tel: "],
        ["(###) ###-####", "###-###-####", "###.###.####", "+## ## #### ####"],
    ),
    (
        "phone",
        ["", "phone "],
        ["0# ## ## ## ##", "0## #### ####", "(0##) #######", "+# (###) ###-####"],
    ),
    (
        "phone",
        ["phone: ", "mobile ", "fax "],
        ["##########", "###-####", "0###/#######", "### ### ###", "0##########"],
    ),
    (
        None,
        ["", "dated "],
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "20##-1#-2# 1#:3#",
            "20##0#1#",
        ],
    ),
    (
        None,
        ["", "total ", "price: "],
        ["#######", "# ### ###", "##.###.###", "######.##", "#.########", "#### ####"],
    ),
    (
        None,
        ["", "ref ", "invoice "],
        ["## ## ## ## ## ## ## ##", "# # # # # # # # #", "####-######", "########"],
    ),
    ("ssn", ["", "SSN "], ["###-##-####"]),
    ("ssn", ["SSN: ", "social security no. "], ["#########", "### ## ####"]),
    (
        "iban",
        ["", "IBAN "],
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR##" + " ####" * 5 + " ###",
        ],
    ),
    (
        None,
        ["", "SKU ", "serial "],
        ["^^##^#^^##^#", "^^## #### ####", "^^###########"],
    ),
    (
        "secret",
        ['token = "', "api_key: ", "secret=", "Bearer "],
        ["%" * 32, "%" * 40, "%" * 64, "#" + "*" * 23],
    ),
    (
        "secret",
        ["", 'password = "', "key "],
        ["??_live_#" + "*" * 23, "???_#" + "*" * 35, "^^^^#^^#^^^^#^^^^#^^"],
    ),
    (None, ["", "commit ", "checksum: ", 'hash = "'], ["%" * 32, "%" * 40, "%" * 64]),
    (
        None,
        ["", "see "],
        [
            "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
            "?????-???????-20##-?????",
            "????/v#/??????_?????",
        ],
    ),
)


def generate_synthetic_examples(documents: DataFrame, count: int = 12_000) -> DataFrame:
    """Generate about ``count`` rows of ``(text, spans)``, each with one synthetic value between two document excerpts.

    Samples at most ``count`` documents by hash and takes an excerpt from each at a hash-derived offset anywhere in the
    text. Digits and at signs are stripped from the excerpts so that they contain no unlabelled PII. If there are no
    documents, the values are generated without surrounding excerpts.
    """

    def extract_excerpt(text: Column) -> Column:
        start = pmod(
            xxhash64(text), greatest(length(text) - 2 * CONTEXT_CHARS + 1, lit(1))
        )
        return regexp_replace(
            substring(text, start + 1, 2 * CONTEXT_CHARS), "[0-9@]", ""
        )

    excerpts = documents.select(
        "doc_id", bind_once(extract_excerpt, sanitized_text()).alias("prose")
    )
    sampled_excerpts = bounded_sample(excerpts, count, "doc_id").select("prose")
    contexts = staged(
        sampled_excerpts.union(
            documents.sparkSession.range(1).select(lit(""))
        ).distinct()
    )
    seeds = contexts.withColumn(
        "copy", explode(sequence(lit(1), lit(max(count // contexts.count(), 1))))
    )

    def choose(choices: Column, salt: Column) -> Column:
        return get(
            choices, pmod(xxhash64("prose", "copy", salt), size(choices)).cast("int")
        )

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabets = create_map(
            *[lit(text) for entry in _PLACEHOLDERS.items() for text in entry]
        )
        return choose(split(coalesce(alphabets[char], char), ""), index)

    templates = from_json(
        lit(
            json.dumps(
                [
                    dict(zip(("kind", "leads", "formats"), template))
                    for template in _TEMPLATES
                ]
            )
        ),
        "array<struct<kind: string, leads: array<string>, formats: array<string>>>",
    )
    prefix = choose(col("template.leads"), lit("lead"))
    fmt = choose(col("template.formats"), lit("format"))
    parts = seeds.withColumn("template", choose(templates, lit("template"))).select(
        "template.kind",
        concat(left("prose", lit(CONTEXT_CHARS)), lit(" "), prefix).alias("before"),
        concat_ws("", transform(split(fmt, ""), fill_placeholder)).alias("value"),
        concat(
            choose(lit([" ", ". ", ", ", '" ', "\n"]), lit("end")),
            right("prose", lit(8)),
        ).alias("after"),
    )
    start = length("before")
    span = struct(start.alias("start"), (start + length("value")).alias("end"), "kind")
    return parts.select(
        concat("before", "value", "after").alias("text"),
        F.filter(array(span), lambda span: span["kind"].isNotNull()).alias("spans"),
    )
