from __future__ import annotations

import pytest

from tallyward.cli import build_parser, main
from tallyward.jobs import JOBS
from tallyward.sources.sinks import read_table
from tests import nine_orders
from tests.compare import rows
from tests.feeds import order

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def source(feeds):
    return feeds(**nine_orders.TABLES)


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
    assert "--as-of" in capsys.readouterr().out


def test_report_is_printed_and_written_to_target(spark, source, target, capsys):
    assert (
        main(["revenue_bridge", source, "--target", target, "--policy", "strict"]) == 0
    )
    assert "Defensible revenue" in capsys.readouterr().out
    assert rows(
        read_table(spark, target, "revenue_bridge").filter("step = 7"), "amount"
    ) == [(225,)]


def test_accepts_json_policy_rules_and_saves_result(spark, source, target):
    rules = '[["unpaid", "no_payment"], ["deferred", "status_is", "confirmed"]]'
    assert (
        main(
            [
                "order_revenue",
                source,
                "--policy",
                rules,
                "--save",
                f"{target}/verdicts",
                "--show",
                "1",
            ]
        )
        == 0
    )
    categories = dict(
        rows(read_table(spark, target, "verdicts"), "order_id", "revenue_category")
    )
    assert (len(categories), categories[3], categories[7]) == (9, "deferred", "unpaid")


def test_quality_report_exits_nonzero_only_on_errors(source, feeds, caplog):
    assert main(["quality_report", source, "--select", "stg_orders"]) == 0
    assert "pass=5, warn=1, error=0" in caplog.text
    assert (
        main(
            [
                "quality_report",
                feeds(raw_orders=[order(1, "lost")]),
                "--select",
                "stg_orders",
            ]
        )
        == 1
    )


@pytest.mark.parametrize(("time", "status"), [("00:30", 0), ("01:30", 0), ("02:30", 1)])
def test_source_freshness_exits_nonzero_only_on_stale_feed(source, time, status):
    as_of = f"2024-02-12T{time}"
    assert (
        main(
            [
                "source_freshness",
                source,
                "--as-of",
                as_of,
                "--limits",
                '{"raw_orders": [1, 2]}',
            ]
        )
        == status
    )


def test_failed_review_still_writes_reports(spark, source, target):
    assert (
        main(
            ["revenue_review_run", source, "--target", target, "--as-of", "2025-01-01"]
        )
        == 1
    )
    assert read_table(spark, target, "revenue_bridge").count() == 10
