"""Tests for the jobs that reconcile the legacy and migrated systems, with hand-computed expected values."""

import random
from decimal import Decimal

from marginbook.business import SPONSOR_MERCHANT, SPONSOR_TERMINAL
from marginbook.plans.migration import breaks, reconciliation, relink, terminals
from marginbook.plans.migration.mapping import infer_measure_pairs
from marginbook.plans.migration.relink import relink_terminals
from marginbook.sources.layout import expand_measure_names


def old(merchant, terminal="01", **values):
    return {"merchant_code": str(merchant), "terminal": terminal, **values}


def new(merchant, terminal="01", period=202608, **values):
    return {
        f"lake_{name}": value
        for name, value in old(merchant, terminal, period=str(period), **values).items()
    }


def test_breaks_are_classified_by_first_matching_cause(report):
    volume_by_cause = {
        "ZERO_SIDE": 0,
        "SIGN_FLIP": -5,
        "DOUBLED": 10,
        "SCALED": 500,
        "SMALL": 6,
        "OTHER": Decimal("6.01"),
    }
    legacy = [old(merchant, volume=5) for merchant in [*range(8), "?"]] + [
        old(7, costmailing=3)
    ]
    migrated = [
        new(merchant, volume=volume)
        for merchant, volume in enumerate([*volume_by_cause.values(), "5.01"])
    ]
    actual = report(
        breaks.reconcile_break_causes,
        legacy=legacy,
        migrated=[*migrated, new("?", volume=5)],
    )
    assert {row[2:] for row in actual} == {
        *((cause, 1, abs(5 - volume)) for cause, volume in volume_by_cause.items()),
        ("MISSING_KEY", 1, 5),
        ("BAD_KEY", 2, 10),
        ("EXPECTED", 1, 3),
    }


def test_month_within_tolerance_ends_break_streak(report):
    months = [(202605, 9), (202606, "0.01"), (202607, -2), (202608, 3)]
    legacy = [old(1, period=period, volume=volume) for period, volume in months] + [
        old(2, period=202607, volume=1)
    ]
    actual = report(
        breaks.reconcile_break_aging, legacy=legacy, migrated=[new("?", volume=1)]
    )
    assert actual == {("CORE", 1, "volume", 3, 202607, 2, 1)}


def test_scorecard_counts_breaks_by_side_and_size(report):
    legacy = [old(1, volume=5, txns=1), old(2, volume=2)]
    actual = report(
        breaks.reconcile_scorecard,
        legacy=legacy,
        migrated=[new(1, volume=4, txns=1), new(3, volume=8)],
    )
    assert actual == {
        (202608, "volume", 7, 12, 1, 1, 1, 2, 11, False),
        (202608, "txns", 1, 1, 0, 0, 0, 0, 0, False),
    }


def test_reconcile_rows_matches_exactly_treats_null_as_zero_and_counts_duplicates(
    report,
):
    legacy = [old("?", None, volume=None)] * 3 + [old(1, volume=1)]
    migrated = [new("", None, volume=0)] * 2 + [
        new(1, volume="1.000001"),
        new(1, period="2026-08"),
    ]
    actual = report(reconciliation.reconcile_rows, legacy=legacy, migrated=migrated)
    assert actual == {(202608, "CORE", 4, 3, 2, 2, 1), (None, "CORE", 0, 1, 0, 0, 1)}


def test_terminal_join_is_null_safe_and_worst_measure_breaks_ties_by_name(report):
    legacy = [old(1, None, volume=5, txns=1)]
    migrated = [new(1, None, volume=3, txns=3)]
    actual = report(
        reconciliation.reconcile_terminals, legacy=legacy, migrated=migrated
    )
    assert actual == {(202608, "CORE", 1, None, "DIFFERENT", 2, 4, "txns", -2)}


def test_detail_reconciliation_normalizes_misspelled_measure_name(report):
    detail = [
        {"rev_menbership": 5},
        {"merchant_code": "?", "volume": 2},
        {"source": "SUB", "volume": 9},
    ]
    migrated = [new(1, rev_membership=4), new("", volume=2), new(2, volume=1)]
    assert report(
        reconciliation.reconcile_detail_to_terminals, detail=detail, migrated=migrated
    ) == {
        (1, "rev_membership", 5, 4, 1, "DIFFERENT"),
        (2, "volume", None, 1, -1, "MIGRATED_ONLY"),
    }


def test_totals_preserve_nulls_and_match_terminal_as_exact_string(report):
    legacy = [
        old(f"0{SPONSOR_MERCHANT}", SPONSOR_TERMINAL, volume=2, txns=None),
        old("?", volume=1),
    ]
    systems = {
        "legacy": legacy,
        "migrated": [new(SPONSOR_MERCHANT, "1", volume=4, txns=0, cost_transfers=7)],
    }
    assert {
        (row[0], *row[-2:])
        for row in report(reconciliation.compare_terminal_totals, **systems)
    } == {
        ("LEFT", *total)
        for total in [("volume", 2), ("txns", None), ("cost_transfers", 0)]
    }
    assert {
        (row[0], *row[-2:])
        for row in report(reconciliation.compare_source_totals, **systems)
    } == {
        *(
            ("LEFT", *total)
            for total in [("volume", 3), ("txns", None), ("cost_transfers", 0)]
        ),
        *(
            ("RIGHT", *total)
            for total in [("volume", 4), ("txns", 0), ("cost_transfers", 7)]
        ),
    }


def test_infer_measure_pairs_matches_rounded_values_and_breaks_ties_by_name(report):
    legacy = [
        old(1, volume="1.005", txns=7),
        old(2, volume=3),
        old(3, volume=4),
        old("?", txns=1),
    ]
    migrated = [new(1, volume="1.01", txns="1.014"), new(2, volume=0), new("?", txns=1)]
    actual = report(infer_measure_pairs, legacy=legacy, migrated=migrated)
    assert actual == {("volume", "lake_txns", 2, 1), ("txns", None, 1, 0)}


def test_moved_terminals_link_merchants_into_a_cluster(report):
    legacy = [old(1, "a", volume=5), old(2, "b", volume=3), old(4, "01", volume=1)]
    migrated = [
        new(2, "a", volume=5),
        new(3, "b", volume="3.01"),
        new(4, "1", volume=1),
    ]
    assert report(
        terminals.reconcile_break_clusters, legacy=legacy, migrated=migrated
    ) == {
        (merchant, 1, 3, Decimal(difference), Decimal("-0.01"), True)
        for merchant, difference in [(1, "5"), (2, "-2"), (3, "-3.01")]
    }
    assert {
        row[1:]
        for row in report(
            terminals.terminal_ownership_audit, legacy=legacy, migrated=migrated
        )
    } == {
        ("a", "MOVED", 1, 1, 1, 2),
        ("b", "MOVED", 1, 1, 2, 3),
        ("01", "LEFT_ONLY", 1, 0, 4, None),
        ("1", "RIGHT_ONLY", 0, 1, None, 4),
    }


def test_idle_terminal_has_rows_but_no_transactions_in_all_three_months(report):
    months = (202606, 202607, 202608)
    measures = expand_measure_names("cost_field:19 cost_depreciation:7 rev_rental:2")
    migrated = [
        new(1, "idle", period, txns=0, **dict.fromkeys(measures, 1))
        for period in months
    ]
    migrated += [new(1, "busy", period, txns=period - 202607) for period in months] + [
        new(1, "new")
    ]
    assert report(terminals.idle_terminals, migrated=migrated) == {
        (1, "idle", 78, 6, 1)
    }


def test_relink_requires_unique_mutual_best_match(report):
    def make_amounts(*values):
        return dict(zip(expand_measure_names("aux:5"), values))

    tied_amounts = make_amounts(7, 7, 7)
    legacy = [
        old(1, "a", **make_amounts(1, 2, 3, 4, 5)),
        old(1, "b", **tied_amounts),
        old(1, "c", **make_amounts(8, 8)),
    ]
    legacy += [
        old(1, "d", **make_amounts(9, 9, 9, 9, 9)),
        old(1, "e", **make_amounts(9, 9, 9, 9)),
    ]
    legacy += [old(1, "paired"), old(1, "f", **make_amounts(6, 6, 6))]
    migrated = [
        new(2, "A", "?", **make_amounts("1.004", 2, 3, 4, 6)),
        new(1, "B", **tied_amounts),
        new(1, None, **tied_amounts),
    ]
    migrated += [
        new(1, "C", **make_amounts(8, 8)),
        new(1, "paired", **tied_amounts),
        new(1, "D", **make_amounts(9, 9, 9, 9, 9)),
    ]
    actual = report(
        relink_terminals,
        legacy=legacy,
        migrated=[*migrated, new(1, "F", 202607, **make_amounts(6, 6, 6))],
    )
    assert {row[4]: row[5:] for row in actual} == {
        "a": ("LINKED", None, 2, "A", 4),
        "A": ("LINKED", 202608, 1, "a", 4),
        "d": ("LINKED", 202608, 1, "D", 5),
        "D": ("LINKED", 202608, 1, "d", 5),
        **dict.fromkeys(["b", "B", None, "e"], ("AMBIGUOUS", *[None] * 4)),
        **dict.fromkeys("cCfF", ("UNMATCHED", *[None] * 4)),
    }


def test_relink_matches_orphans_with_same_or_unknown_period(report):
    periods = {
        "a": (202607, 202607),
        "b": (None, 202607),
        "c": (202607, "?"),
        "d": (None, "?"),
        "e": (202607, 202608),
    }
    legacy, migrated = [], []
    for amount, (terminal, (legacy_period, migrated_period)) in enumerate(
        periods.items(), 1
    ):
        amounts = dict.fromkeys(["volume", "txns", "gross_commission"], amount)
        legacy.append(old(1, terminal, period=legacy_period, **amounts))
        migrated.append(new(1, terminal.upper(), migrated_period, **amounts))
    partners = {
        row[4]: row[8]
        for row in report(relink_terminals, legacy=legacy, migrated=migrated)
    }
    assert partners == {terminal: terminal.swapcase() for terminal in "abcdABCD"} | {
        "e": None,
        "E": None,
    }


def test_relink_limits_candidate_pairs_for_common_fees_without_losing_matches(
    spark, tables, monkeypatch
):
    rng = random.Random(0)
    fee_columns = [f"fee_a_fixed_{n}" for n in range(1, 7)]
    original_staged = relink.staged
    candidate_pairs = []
    charges = [
        {column: rng.randint(1, 60) for column in fee_columns} for _ in range(1000)
    ]
    legacy = [
        old(1, f"old {number}", **amounts) for number, amounts in enumerate(charges)
    ]
    migrated = [
        new(1, f"new {n}", **amounts | {rng.choice(fee_columns): 1})
        for n, amounts in enumerate(charges)
    ]

    def spy_staged(df):
        df = original_staged(df)
        candidate_pairs.extend(df.collect() if "other_profile" in df.columns else [])
        return df

    monkeypatch.setattr(relink, "staged", spy_staged)
    linked = relink_terminals(spark, tables(legacy=legacy, migrated=migrated)).collect()
    assert len(linked) == 2000 and all(
        row.terminal[3:] == row.partner_terminal[3:] for row in linked
    )
    assert len(candidate_pairs) < 3000
