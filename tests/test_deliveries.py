"""Tests that deliveries are validated per file and landed atomically and idempotently."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType

from marginbook.business_rules import BusinessRules
from marginbook.plans.deliveries import validate_layout, land_deliveries
from marginbook.settings import ABSENT_MEASURES
from marginbook.sources.footers import Layout
from marginbook.sources.layout import DETAIL, FEED_SCHEMAS
from marginbook.sources.publishing import PublishedTable
from marginbook.sources.schema import SchemaError
from marginbook.sources.tables import Tables
from tests.agreement import to_tuples
from tests.builders import build_full_table, cast_column, without


def make_transaction_row(period, source):
    """Build a single-row detail table with a direct margin of 7."""
    return build_full_table(
        DETAIL,
        [{"period": period, "source": source, "net_commission": 10, "bad_debt": 3}],
    )


def deliver(inbox, files):
    for name, table in files.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, inbox / name)
    return str(inbox)


@pytest.fixture
def land(spark, samples, tmp_path):
    return lambda inbox: set(
        to_tuples(
            land_deliveries(
                spark,
                str(samples / "sf0.001"),
                inbox,
                ["retired_*"],
                str(tmp_path / "out"),
            )
        )
    )


def test_invalid_deliveries_are_held_until_fixed(spark, land, tmp_path):
    files = {
        "old [1].parquet": without(make_transaction_row(202401, ""), "retired_*"),
        "undated.parquet": make_transaction_row(None, None),
        "august/proc.parquet": make_transaction_row(202608, "PROC").rename_columns(
            {"bad_debt": "Bad Debt"}
        ),
        "august/core.parquet": make_transaction_row(202608, "CORE"),
        "august/sponsor.parquet": without(
            make_transaction_row(202608, "CORE"), "fee_fine_*"
        ),
        "august/sub.parquet": cast_column(
            make_transaction_row(202608, "SUB"), "bad_debt", pa.string()
        ),
    }
    expected_landed = {
        (202401, "", "LANDED", 1, 0, 0, 0, 7),
        (None, None, "LANDED", 1, 0, 0, 0, 0),
        (202608, "PROC", "LANDED", 1, 0, 1, 0, 7),
    }
    expected_held = {(202608, "SUB", "HELD", 1, 0, 0, 1, None)}
    inbox = deliver(tmp_path / "inbox", files)
    output_dir = tmp_path / "out"
    assert land(inbox) == {
        *expected_landed,
        *expected_held,
        (202608, "CORE", "HELD", 2, 2, 0, 0, None),
    }
    findings = (
        PublishedTable(spark, f"{output_dir}/findings", "problem").read().collect()
    )
    assert {(Path(file).stem, *finding) for file, *finding in findings} == {
        ("proc", "RESPELLED", "bad_debt", "Bad Debt", "decimal(18,4)"),
        ("sponsor", "MISSING", "fee_fine_1", None, None),
        ("sponsor", "MISSING", "fee_fine_2", None, None),
        ("sub", "NOT_NUMERIC", "bad_debt", "bad_debt", "string"),
    }

    files_before = set(output_dir.glob(f"{DETAIL}.parquet/period=202401/part-*"))
    deliver(
        tmp_path / "inbox",
        {"august/sponsor.parquet": make_transaction_row(202608, "CORE")},
    )
    assert land(inbox) == {
        *expected_landed,
        *expected_held,
        (202608, "CORE", "LANDED", 2, 0, 0, 0, 14),
    }
    assert (
        set(output_dir.glob(f"{DETAIL}.parquet/period=202401/part-*")) == files_before
    )
    landed_df = Tables(spark, str(output_dir)).detail
    assert landed_df.count() == 5
    assert set(landed_df.dtypes) == {
        (field.name, field.dataType.simpleString()) for field in FEED_SCHEMAS[DETAIL]
    }


def test_later_inbox_overwrites_or_removes_only_its_own_deliveries(
    spark, land, tmp_path
):
    unpartitioned_files = {
        f"{source}.parquet": make_transaction_row(202608, source)
        for source in ("CORE", "SUB", "PROC")
    }
    land(deliver(tmp_path / "first", unpartitioned_files))
    row_without_keys = make_transaction_row(0, "").drop_columns(["period", "source"])
    partitioned_files = {
        "period=202608/source=CORE/a.parquet": pa.concat_tables([row_without_keys] * 2),
        "period=202608/source=SUB/a.parquet": without(row_without_keys, "tax_id"),
    }
    assert {
        row[1:4] for row in land(deliver(tmp_path / "second", partitioned_files))
    } == {
        ("CORE", "LANDED", 2),
        ("SUB", "HELD", 1),
    }
    landed_df = Tables(spark, str(tmp_path / "out")).detail
    assert dict(to_tuples(landed_df.groupBy("source").count())) == {
        "CORE": 2,
        "PROC": 1,
    }


def test_file_with_invalid_delivery_key_aborts_landing(land, tmp_path):
    with pytest.raises(SchemaError, match=r"stray\.parquet"):
        land(
            deliver(
                tmp_path / "inbox",
                {
                    "stray.parquet": cast_column(
                        make_transaction_row(202608, "CORE"), "period", pa.string()
                    )
                },
            )
        )
    assert not (tmp_path / "out").exists()


def test_empty_inbox_returns_empty_report(land, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert land(str(tmp_path / "inbox")) == set()


def test_column_name_variant_is_accepted_only_if_unambiguous():
    def get_findings(dropped, added=()):
        columns = {
            field.name: field.dataType
            for field in FEED_SCHEMAS[DETAIL]
            if field.name not in dropped
        }
        layout = Layout(columns | dict.fromkeys(added, DoubleType()), {"file": 1})
        return [
            finding[:2]
            for finding in validate_layout(
                layout, BusinessRules.parse({ABSENT_MEASURES: "txns"})
            ).findings
        ]

    similar_names = ["issuer_share_foreign", "issuershare_foreign"]
    assert get_findings(similar_names[1:]) == [("MISSING", similar_names[1])]
    assert get_findings(similar_names[1:], ["ISSUERSHAREFOREIGN"]) == [
        ("RESPELLED", similar_names[1])
    ]
    assert get_findings(similar_names, ["ISSUERSHAREFOREIGN"]) == [
        ("MISSING", name) for name in similar_names
    ]
    assert get_findings(["txns"]) == [] and get_findings(
        ["txns"], ["TXNS", "t-xns"]
    ) == [("MISSING", "txns")]
