"""Run a job from the command line. The job's keyword arguments are exposed as options.

The exit status is 1 if a job that runs checks reports an error, and 0 if it reports only warnings.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyward.estimators.chargebacks import DisputeAssumptions
from tallyward.jobs import JOBS
from tallyward.operators.freshness import FRESHNESS_THRESHOLDS, FreshnessThresholds
from tallyward.operators.policy import STANDARD, STRICT, Policy, Rule
from tallyward.plans.quality import ChecksFailed, require_no_errors
from tallyward.session import build_session
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialise

log = logging.getLogger("tallyward")

# Jobs that run checks, mapped to the column that holds the check status.
STATUS_COLUMN_BY_JOB = {
    "quality_report": "status",
    "source_freshness": "status",
    "revenue_review_run": "run_status",
}


def _parse_policy(text: str) -> Policy:
    """standard, strict, or a JSON list of [category, test] or [category, test, value] rules"""
    return {"standard": STANDARD, "strict": STRICT}.get(text) or [
        Rule(*rule) for rule in json.loads(text)
    ]


def _parse_freshness_thresholds(text: str) -> dict[str, FreshnessThresholds]:
    """warning and error thresholds in hours as JSON, such as {"raw_orders": [36, 48]}; omitted feeds are skipped"""
    return {
        feed: FreshnessThresholds(FRESHNESS_THRESHOLDS[feed].column, *hours)
        for feed, hours in json.loads(text).items()
        if hours
    }


def _parse_assumptions(text: str) -> DisputeAssumptions:
    """dispute assumptions as JSON, such as {"cancelled_rate": 0.5, "fee": 20}"""
    return DisputeAssumptions(**json.loads(text))


def _parse_names(text: str) -> list[str]:
    """comma-separated names or shell-style patterns"""
    return text.split(",")


# Option parsers, keyed by the type annotation of the job parameter.
_SCALAR_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "Decimal": Decimal,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}
_STRUCTURED_PARSERS = {
    "Policy": _parse_policy,
    "Mapping[str, Limits | None]": _parse_freshness_thresholds,
    "DisputeAssumptions": _parse_assumptions,
    "Sequence[str]": _parse_names,
}


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.add_argument(
        "source", help="folder of delivered feeds, raw area, or catalog:<database>"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        type_name = parameter.annotation.removesuffix(" | None")
        parse_value = _SCALAR_PARSERS.get(type_name) or _STRUCTURED_PARSERS[type_name]
        help_text = (
            f"default: {parameter.default}"
            if type_name in _SCALAR_PARSERS
            else parse_value.__doc__
        )
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, type=parse_value, default=argparse.SUPPRESS, help=help_text
        )
    subparser.add_argument(
        "--save",
        metavar="TABLE",
        help="also store the whole result as a table in this folder",
    )
    subparser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=50,
        help="rows to print (default: 50)",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in the arguments and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, num_rows, settings = (
        options.pop(key) for key in ("job", "save", "show", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session(
        f"tallyward {job_name}",
        settings=dict(setting.split("=", 1) for setting in settings),
    )
    result = JOBS[job_name](spark, **options)
    if output_path:
        result = Table(spark, output_path).replace(result)
    elif job_name in STATUS_COLUMN_BY_JOB:
        result = materialise(result)
    result.show(num_rows, truncate=False)

    try:
        if job_name in STATUS_COLUMN_BY_JOB:
            require_no_errors(result, STATUS_COLUMN_BY_JOB[job_name])
    except ChecksFailed:
        log.error("%s found errors", job_name)
        return 1
    return 0
