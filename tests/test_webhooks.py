"""Tests of the webhook parser against Python's JSON parser. All bodies are synthetic; most are deliberately invalid."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime

from tallyward.plans.loading import ingest_payment_webhooks
from tallyward.sources.sinks import read_table
from tests.compare import rows
from tests.feeds import settlement_body, webhook

VERDICT_CASES = {
    "{}": "accepted",
    ' \n{"amount": null}\t': "accepted",
    '{"Amount": "x", "meta": {"amount": [1, {"a": "}"}]}}': "accepted",
    '{"amount": "-1234567890123456.00", "attempted_at": "2024-02-29T23:59:59"}': "accepted",
    '{"\\u0061mount": "\\u0031.00"}': "accepted",
    '{"note": "' + "ü" * 200_000 + '"}': "accepted",
    '{"note": 1, "note": 2}': "accepted",
    "": "malformed",
    "null": "malformed",
    "12": "malformed",
    '""': "malformed",
    "[]": "malformed",
    "[{}]": "malformed",
    "{}{}": "malformed",
    "{},{}": "malformed",
    "{}]": "malformed",
    "{},{}]": "malformed",
    '{}],"parts":[{},{}': "malformed",
    "{} x": "malformed",
    "{'amount': '1.00'}": "malformed",
    '{"amount": "1.00",}': "malformed",
    '{"note": NaN}': "malformed",
    '{"note": 01}': "malformed",
    '{"note": "raw\nline break"}': "malformed",
    '{"currency": "unclosed\n, "amount": "1.00"}': "malformed",
    '{"note": "\\q"}': "malformed",
    '{"meta": [{}': "malformed",
    '{"amount": ""}': "bad_value",
    '{"amount": "1.5"}': "bad_value",
    '{"amount": "+1.50"}': "bad_value",
    '{"amount": "1.50\\n"}': "bad_value",
    '{"amount": "١.٥٠"}': "bad_value",
    '{"gateway_fee": "12345678901234567.00"}': "bad_value",
    '{"attempted_at": "2025-02-29T10:00:00"}': "bad_value",
    '{"attempted_at": "2025-01-09T24:00:00"}': "bad_value",
    '{"attempted_at": "2025-01-09T23:59:60"}': "bad_value",
    '{"processed_at": "2025-01-09T14:05:00.0"}': "bad_value",
    '{"processed_at": "2025-1-9T14:05:00"}': "bad_value",
}


def get_verdicts_by_body(spark, feeds, bodies):
    source = feeds(
        payment_webhooks=[
            webhook(delivery_id, 1, 1, body) for delivery_id, body in enumerate(bodies)
        ]
    )
    return {
        bodies[n]: verdict
        for n, verdict in rows(
            ingest_payment_webhooks(spark, source), "delivery_id", "verdict"
        )
    }


def is_real_time(text):
    try:
        return (
            datetime.fromisoformat(text).replace(microsecond=0, tzinfo=None).isoformat()
            == text
        )
    except ValueError:
        return False


def reference_verdict(body):
    try:
        payload = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(payload, dict):
        return "malformed"
    is_amount = re.compile(r"-?[0-9]{1,16}\.[0-9][0-9]").fullmatch
    validators = {
        "amount": is_amount,
        "gateway_fee": is_amount,
        "attempted_at": is_real_time,
        "processed_at": is_real_time,
    }
    is_valid = all(
        payload.get(field) is None or validator(payload[field])
        for field, validator in validators.items()
    )
    return "accepted" if is_valid else "bad_value"


def test_known_cases_return_expected_verdicts(spark, feeds):
    assert get_verdicts_by_body(spark, feeds, list(VERDICT_CASES)) == VERDICT_CASES


def test_fuzzed_bodies_match_reference_parser(spark, feeds):
    rng = random.Random(5)
    valid_body = json.dumps(
        settlement_body() | {"meta": {"flags": ["a\\", 1.5, None, True], "more": {}}}
    )
    bodies = {valid_body[:end] for end in range(len(valid_body))} | {
        valid_body[start:] for start in range(len(valid_body))
    }
    for _ in range(4000):
        position = rng.randrange(len(valid_body) + 1)
        noise = rng.choice(["", *'{}[]",:\\ 09.-ex\n'])
        bodies.add(
            valid_body[:position] + noise + valid_body[position + rng.randrange(3) :]
        )
    assert get_verdicts_by_body(spark, feeds, sorted(bodies)) == {
        body: reference_verdict(body) for body in bodies
    }


def test_overlapping_batches_store_and_quarantine_each_delivery_once(
    spark, feeds, target
):
    valid = webhook(1, 1, 1, settlement_body())
    malformed = webhook(2, 2, 1, "timed out")
    for batch in ([valid, malformed], [valid, webhook(3, None, 1, "{}")], [malformed]):
        ingest_payment_webhooks(spark, feeds(payment_webhooks=batch), target)
    assert rows(
        read_table(spark, target, "webhook_payments"), "delivery_id", "currency"
    ) == [(1, "USD")]
    assert sorted(
        rows(
            read_table(spark, target, "quarantine/payment_webhooks"),
            "delivery_id",
            "body",
            "verdict",
        )
    ) == [
        (2, "timed out", "malformed"),
        (3, "{}", "no_payment_id"),
    ]
