from decimal import Decimal

import pytest

from marginbook.cli import build_parser, main, run_job
from marginbook.jobs import discover_jobs
from marginbook.settings import SPONSOR_TAX_IDS
from tests.agreement import to_tuples


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"marginbook {name}" in capsys.readouterr().out


def test_options_are_parsed_by_type():
    command = "profile_all_measures data --period None --threshold 0.005 --merchants 1 2 --no-exclude-sources --sources"
    args = build_parser().parse_args(command.split())
    assert (args.period, args.threshold, args.merchants) == (
        None,
        Decimal("0.005"),
        [1, 2],
    )
    assert (args.exclude_sources, args.sources, args.ordered) == (False, [], False)


def test_malformed_option_prints_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["reconcile_merchants", "data", "--tolerance", "a cent"]
        )
    assert "'a cent' is no Decimal" in capsys.readouterr().err


def test_options_are_passed_to_job(spark, tables):
    data_dir = tables(
        detail=[{"period": 202401, "cost_depreciation_1": 5, "bad_debt": 2}]
    )
    args = build_parser().parse_args(
        ["statement_summary", data_dir, "--first-period", "202401", "--cash-basis"]
    )
    assert to_tuples(run_job(spark, args).select("period", "direct_margin")) == [
        (202401, -2)
    ]


def test_business_identifier_option_overrides_session_config(spark, tables, settings):
    settings({SPONSOR_TAX_IDS: "1"})
    data_dir = tables(detail=[{"volume": 1}, {"tax_id": "77", "volume": 2}])
    args = build_parser().parse_args(
        ["consolidated_kpis", data_dir, "--sponsor-tax-ids", "77"]
    )
    assert to_tuples(run_job(spark, args).select("volume_consolidated")) == [(1,)]


def test_result_is_printed_or_saved(spark, tables, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("marginbook.cli.build_session", lambda master: spark)
    data_dir = tables(detail=[{"product": "VT", "subproduct": "1"}], catalog=[{}])
    command = ["orphan_products", data_dir, "--period", "202608"]
    main(command)
    assert "VT-1" in capsys.readouterr().out
    main([*command, "--save", str(tmp_path / "orphans"), "--format", "csv"])
    assert to_tuples(spark.read.csv(str(tmp_path / "orphans"), header=True)) == [
        ("VT-1", "1")
    ]
