import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql.functions import col, lit

from marginbook.business_rules import BusinessRules
from marginbook.functions.amounts import multiply_divide, prorate, scale_by
from marginbook.functions.codes import parse_numeric_key, resolve_merchant_key
from marginbook.functions.literals import string_array_literal
from marginbook.functions.periods import (
    add_months,
    month_index,
    month_index_to_period,
    parse_period,
    to_utc_date,
)
from marginbook.functions.products import product_key
from marginbook.functions.tags import TagBitset
from marginbook.settings import (
    ACQUIRER_BASIC,
    GENERIC_SUBPRODUCTS,
    RENUMBERED_PRODUCTS,
    SUBSIDIARY_BASIC,
)
from marginbook.sources.constants import create_constant_table

DEFAULT_RULES = BusinessRules.parse({})


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_constant_table(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def round_half_away_from_zero(value: Fraction, decimals: int) -> Fraction:
    magnitude = Fraction(
        floor(abs(value) * 10**decimals + Fraction(1, 2)), 10**decimals
    )
    return magnitude if value >= 0 else -magnitude


def amount(rng: random.Random, max_integer_digits: int) -> Decimal:
    return Decimal(
        f"{rng.randrange(1, 10 ** rng.randint(1, max_integer_digits + 6))}e-6"
    )


def test_parse_numeric_key_accepts_only_plain_integers(spark):
    cases = {
        "007": 7,
        " 12 ": 12,
        "+3": 3,
        "-4": -4,
        "0" * 40 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(
            [
                str(2**63),
                "x1",
                "",
                " ",
                "-",
                "1 2",
                "1.0",
                "1e3",
                "\t7",
                "7\n",
                "７",
                None,
            ]
        ),
    }
    assert evaluate(
        spark, parse_numeric_key("code"), [(code,) for code in cases], "code string"
    ) == list(cases.values())


def test_merchant_key_uses_sponsored_code_only_for_acquirer_sponsor_rows(spark):
    rows = [
        ("CORE", "90000000001", "1", "2"),
        ("CORE", "90000000001", "1", "junk"),
        ("PROC", "90000000001", "1", "2"),
        (None, "90000000001", "1", "2"),
        ("CORE", " 90000000001", "1", "2"),
    ]
    schema = "source string, tax_id string, merchant_code string, sponsored_code string"
    assert evaluate(spark, resolve_merchant_key(DEFAULT_RULES), rows, schema) == [
        2,
        None,
        1,
        1,
        1,
    ]
    assert (
        evaluate(
            spark, resolve_merchant_key(DEFAULT_RULES, enabled=False), rows, schema
        )
        == [1] * 5
    )


def test_product_key_applies_all_default_rules(spark):
    cases = {
        ("CORE", "1", None, None, 202608): "BS-BP",
        ("PROC", "1", "0", "7", 202608): "BS-BP",
        ("SUB", "1", "", "", 202608): "PK-BA",
        (None, "1", None, None, 202608): None,
        (None, "1", "", "7", 202608): "-7",
        ("CORE", "1", "QR", "BP", 202608): "BS-BP",
        ("SUB", "1", "QR", "BP", 202608): "QR-BP",
        ("SUB", "1", "QR", "PR", 202608): "PK-PR",
        ("CORE", "1", "0", "", 202608): "BS-0",
        ("CORE", "1", None, "20", 202608): None,
        ("CORE", "1", "QR", "20", 202608): "QR-QR",
        ("CORE", "1", " QR ", "", 202608): "QR-QR",
        ("CORE", "1", "QR", None, 202608): None,
        ("CORE", "1", "VD", "2", 202312): "VD-2",
        ("CORE", "1", "VD", "2", 202401): "VD-8",
        ("CORE", "1", "VD", "2", None): "VD-2",
        ("CORE", "1", "VD ", "2", 202401): "VD-2",
        (None, "90000000002", None, None, None): "VL-5",
    }
    schema = (
        "source string, tax_id string, product string, subproduct string, period int"
    )
    assert evaluate(spark, product_key(DEFAULT_RULES), cases, schema) == list(
        cases.values()
    )


def test_product_rules_are_configurable(spark, settings):
    settings(
        {
            ACQUIRER_BASIC: "A,1,x",
            SUBSIDIARY_BASIC: "S,2,y",
            GENERIC_SUBPRODUCTS: "98,99",
        }
    )
    settings({RENUMBERED_PRODUCTS: "QR-1@202501=5,QR-1@202601=6"})
    cases = {
        ("CORE", "1", None, None, 202608): "A-1",
        ("SUB", "1", "QR", "y", 202608): "S-y",
        ("CORE", "1", "QR", "99", 202608): "QR-QR",
        ("CORE", "1", "QR", "20", 202608): "QR-20",
        ("CORE", "1", "QR", "1", 202412): "QR-1",
        ("CORE", "1", "QR", "1", 202512): "QR-5",
        ("CORE", "1", "QR", "1", 202601): "QR-6",
        ("CORE", "1", "VD", "2", 202601): "VD-2",
    }
    schema = (
        "source string, tax_id string, product string, subproduct string, period int"
    )
    assert evaluate(spark, product_key(BusinessRules.of(spark)), cases, schema) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("name", "value"), [(ACQUIRER_BASIC, "A,1"), (RENUMBERED_PRODUCTS, "QR-1=5")]
)
def test_malformed_product_rule_error_names_the_setting(spark, settings, name, value):
    settings({name: value})
    with pytest.raises(ValueError, match=name):
        BusinessRules.of(spark)


def test_tag_bitset_spans_multiple_64_bit_words(spark):
    bitset = TagBitset(
        [*(f"product:P{i:03d}" for i in range(150)), "non_sub", "unknown"]
    )
    df = create_constant_table(
        spark,
        [("CORE", "P149"), ("SUB", "P000"), (None, None)],
        "source string, product string",
    )
    predicates = [
        bitset.row_has_any(lit(bitset.of_tags(tags)).cast("array<bigint>"))
        for tags in (
            ["product:P149"],
            ["product:P000", "product:P070"],
            ["non_sub"],
            ["unknown"],
            [],
        )
    ]
    assert len(bitset.columns) == 3
    assert [
        list(row)
        for row in df.withColumns(bitset.of_row(DEFAULT_RULES))
        .select(*predicates)
        .collect()
    ] == [
        [True, False, True, False, False],
        [False, True, False, False, False],
        [False] * 5,
    ]


def test_multiply_divide_is_exact_beyond_38_digits(spark):
    rng = random.Random(1)
    rows = [(0, 5, 3), (5, 0, 3), (10**26 - 1, 10**27 - 1, 10**26 + 7)]
    rows += [
        (rng.randrange(10**22), rng.randrange(10**26), rng.randrange(10**15, 10**25))
        for _ in range(200)
    ]
    schema = "a decimal(38,0), b decimal(38,0), c decimal(38,0)"
    result = evaluate(spark, multiply_divide(*map(col, "abc")), rows, schema)
    assert [(int(quotient), int(remainder)) for quotient, remainder in result] == [
        divmod(a * b, c) for a, b, c in rows
    ]


def test_prorate_rounds_only_once(spark):
    rng = random.Random(2)
    rows = [
        tuple(map(Decimal, row))
        for row in [("1", "1", "200"), ("-1", "1", "200"), ("1", "1", "200.000001")]
    ]
    rows += [
        (amount(rng, 14), -amount(rng, 14), 1 + amount(rng, 14)) for _ in range(200)
    ]
    result = evaluate(
        spark,
        prorate(*map(col, "abc")),
        rows,
        "a decimal(38,6), b decimal(38,6), c decimal(38,6)",
    )
    assert result == [
        round_half_away_from_zero(Fraction(a) * Fraction(b) / Fraction(c), 2)
        for a, b, c in rows
    ]


def test_scale_by_rounds_only_once(spark):
    rng = random.Random(3)
    factor = Fraction(14035, 13000)
    amounts = [
        Decimal("0.0013"),
        Decimal("-0.0013"),
        *(amount(rng, 18) for _ in range(200)),
    ]
    result = evaluate(
        spark,
        scale_by(col("a"), factor),
        [(value,) for value in amounts],
        "a decimal(38,6)",
    )
    assert result == [
        round_half_away_from_zero(Fraction(value) * factor, 6) for value in amounts
    ]


def test_month_arithmetic_crosses_year_boundary(spark):
    assert [add_months(202512, 1), add_months(202601, -1), add_months(202608, -12)] == [
        202601,
        202512,
        202508,
    ]
    next_period = month_index_to_period(month_index(col("period")) + 1)
    assert evaluate(spark, next_period, [(202511,), (202512,)], "period int") == [
        202512,
        202601,
    ]
    with pytest.raises(ValueError, match="not a month"):
        add_months(202613, 1)


def test_parse_period_requires_exactly_six_digits(spark):
    rows = [
        ("202608",),
        ("000001",),
        ("2026-08",),
        (" 202608",),
        ("202608\n",),
        ("20268",),
        (None,),
    ]
    assert evaluate(spark, parse_period(col("text")), rows, "text string") == [
        202608,
        1,
        *[None] * 5,
    ]


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        (datetime(2026, 9, 1, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),),
    ]
    assert evaluate(spark, to_utc_date(col("at")), timestamps, "at timestamp") == [
        date(2026, 9, 1),
        date(1969, 12, 31),
    ]


def test_string_array_literal_preserves_special_characters(spark):
    strings = ["it's", "back\\slash", "`", "", "añejo"]
    assert spark.range(1).select(string_array_literal(strings)).first()[0] == strings
