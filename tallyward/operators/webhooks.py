"""Parse and validate the payment gateway's JSON webhooks. Supports batch and streaming DataFrames."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import with_columns_once
from tallyward.functions.money import MONEY_TYPE
from tallyward.operators.staging import stg_payments

ACCEPTED = "accepted"

# Fields extracted from the JSON body. All are read as strings; other fields are ignored.
PAYLOAD_FIELDS = (
    "payment_status",
    "amount",
    "currency",
    "payment_method",
    "gateway_fee",
    "attempted_at",
    "processed_at",
    "issuer_region",
)

# Required formats for typed fields, such as 12.50 and 2025-01-09T14:05:00. Casting alone is too permissive.
_AMOUNT_SPEC = (r"\A-?[0-9]{1,16}\.[0-9]{2}\z", MONEY_TYPE)
_TIMESTAMP_SPEC = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "timestamp_ntz",
)
_TYPED_FIELD_SPECS = {
    "amount": _AMOUNT_SPEC,
    "gateway_fee": _AMOUNT_SPEC,
    "attempted_at": _TIMESTAMP_SPEC,
    "processed_at": _TIMESTAMP_SPEC,
}

_PAYLOAD_FIELDS_DDL = ", ".join(
    f"{name}: string" for name in (*PAYLOAD_FIELDS, "body_seal")
)
_WRAPPED_PAYLOAD_SCHEMA = f"parts array<struct<{_PAYLOAD_FIELDS_DDL}>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _parse_payload(deliveries: DataFrame) -> DataFrame:
    """Parse the body into `members`, which is null unless the body is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the body is wrapped in an array
    between two sentinels containing its hash. Both sentinels appear at the expected positions only if the
    body is a single complete value. `damaged` is the corrupt-record column, set when the parser skips an error.
    """
    body_hash = F.xxhash64("body").cast("string")
    sentinel = F.concat(F.lit('{"body_seal":"'), body_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        "body",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    start_sentinel, payload, end_sentinel = (
        F.get("parsed.parts", index) for index in range(3)
    )
    is_well_formed = (
        F.isnull("parsed.damaged")
        & (F.array_size("parsed.parts") == 3)
        & (start_sentinel["body_seal"] == body_hash)
        & (end_sentinel["body_seal"] == body_hash)
    )
    parsed = with_columns_once(
        deliveries,
        {"parsed": F.from_json(wrapped, _WRAPPED_PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)},
    )
    return with_columns_once(parsed, {"members": F.when(is_well_formed, payload)})


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add a `verdict` to every delivery, populating staged payment columns and `issuer_region` for accepted ones.

    The verdict is `no_payment_id`, `malformed`, `bad_value` or `accepted`. An invalid body never fails the job.
    """
    raw_fields = {name: F.col("members")[name] for name in PAYLOAD_FIELDS}
    typed_fields = {
        name: F.when(
            raw_fields[name].rlike(pattern), raw_fields[name].try_cast(data_type)
        )
        for name, (pattern, data_type) in _TYPED_FIELD_SPECS.items()
    }
    has_invalid_value = reduce(
        or_,
        (raw_fields[name].isNotNull() & F.col(name).isNull() for name in typed_fields),
    )
    verdict = (
        F.when(F.col("payment_id").isNull(), "no_payment_id")
        .when(F.col("members").isNull(), "malformed")
        .when(has_invalid_value, "bad_value")
        .otherwise(ACCEPTED)
    )
    validated = with_columns_once(
        with_columns_once(_parse_payload(deliveries), raw_fields | typed_fields),
        {"verdict": verdict},
    )
    payments = validated.withColumns(
        {name: F.when(accepted(), F.col(name)) for name in PAYLOAD_FIELDS}
    )
    return stg_payments(
        payments, "issuer_region", "delivery_id", "received_at", "verdict", "body"
    )


def accepted() -> Column:
    """Return a predicate matching deliveries that passed validation."""
    return F.col("verdict") == ACCEPTED


def get_accepted_deliveries(validated: DataFrame) -> DataFrame:
    """Return accepted deliveries as staged payment attempts."""
    return validated.filter(accepted()).drop("verdict", "body")


def get_rejected_deliveries(validated: DataFrame) -> DataFrame:
    """Return rejected deliveries with their envelope columns, raw body and verdict."""
    envelope_columns = ("delivery_id", "payment_id", "order_id", "received_at")
    return validated.filter(~accepted()).select(*envelope_columns, "body", "verdict")
