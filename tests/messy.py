"""Random feeds with frequent nulls, ties, duplicates, orphan records and boundary values.

All data is synthetic, including the deliberately malformed webhook bodies. Values are sampled from
low-cardinality domains so that they collide often.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.feeds import (
    change_event,
    order,
    payment,
    refund,
    settlement_body,
    shipment,
    webhook,
)

ORDER_IDS = range(1, 91)

# Month and year ends, both daylight-saving transitions in New York, and implausible years.
_BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:30",
        "2024-01-31 23:59:59",
        "2024-03-08 02:30",
        "2024-03-10 02:30",
        "2024-04-30 12:00",
        "2024-09-30 23:59:59",
        "2024-11-03 01:30",
        "2024-12-03 23:00",
        "2024-12-31 23:59:59",
        "2025-01-02 18:00",
        "2204-02-01",
    )
]
_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 1, 24, 36, 48, 168)
    for micros in (0, 0, 1)
]

_MALFORMED_BODIES = [
    None,
    "",
    "timed out",
    '{"payment_status":"fai',
    "[1]",
    '"text"',
    '{"amount":"1.00"} trailing',
]
_EPOCH_VALUES = [None, 0, -1, 2**63 - 1, -(2**63)] + [
    seconds * ticks_per_second + offset
    for seconds in (946_684_800, 1_678_588_200, 4_102_444_800)
    for ticks_per_second in (1, 10**3, 10**6, 10**9)
    for offset in (-1, 0, 999)
]


class _RandomRecordFactory(random.Random):
    def maybe(self, values, null_rate=0.1):
        return None if self.random() < null_rate else self.choice(values)

    def time(self, null_rate=0.12):
        return self.maybe(
            [self.choice(_BASE_TIMESTAMPS) + self.choice(_OFFSETS)], null_rate
        )

    def amount(self):
        return self.maybe(
            ["0", "0.01", "5", "5", "19.99", "19.99", "100", "-15", "1234567.89"]
        )

    def currency(self):
        return self.maybe(["USD", "USD", "USD", "usd", "GBP", "Eur", " USD", "CAD", ""])

    def order_id(self):
        return self.maybe(
            [1, self.randrange(1, 100), self.randrange(1, 100), self.randrange(1, 100)],
            0.05,
        )

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def order(self, order_id):
        statuses = [
            "completed",
            "Completed",
            "confirmed",
            "CANCELLED",
            "placed",
            "placed",
            "placed ",
            "on_hold",
        ]
        return order(
            order_id,
            self.maybe(statuses),
            self.amount(),
            self.currency(),
            self.time(),
            self.time(),
            self.maybe([1, 2]),
        )

    def payment(self, payment_id):
        status = self.maybe(
            [
                "succeeded",
                "SUCCEEDED",
                "succeeded",
                "failed",
                "Failed",
                "pending",
                " succeeded",
            ]
        )
        fee = self.maybe(["0", "0.30", "0.45", "0.88", "3.20"])
        method = self.maybe(["card", "Card", "wallet", "card "])
        return payment(
            payment_id,
            self.order_id(),
            status,
            self.amount(),
            fee,
            self.time(),
            self.currency(),
            method,
            self.time(),
        )

    def refund(self, refund_id):
        status = self.maybe(
            ["completed", "completed", "Completed", "pending", "rejected", "completed "]
        )
        reason = self.maybe(
            ["damaged", "Cancellation", "", 'ÉTÉ "quoted"\nsecond line']
        )
        row = refund(
            refund_id,
            self.order_id(),
            self.amount(),
            self.time(),
            status,
            self.currency(),
            reason,
        )
        return row | {
            "requested_at": self.time(),
            "payment_id": self.maybe(range(1, 250)),
        }

    def shipment(self, shipment_id):
        carrier = self.maybe(["Swift", "swift", "TÖRN"])
        status = self.maybe(["Delivered", "in_transit"])
        return shipment(
            shipment_id,
            self.order_id(),
            self.time(0.3),
            self.time(0.3),
            carrier,
            self.amount(),
            status,
        )

    def body(self):
        if self.random() < 0.1:
            return self.choice(_MALFORMED_BODIES)
        timestamp = self.choice(_BASE_TIMESTAMPS).isoformat()
        payload = settlement_body(
            amount=self.maybe(
                [*["12.50", "-0.00", "100.00"] * 8, "12.5", "1e3", " 1.00", "1.00\n"]
            ),
            at=self.maybe(
                [
                    *[timestamp] * 24,
                    "2025-02-30T10:00:00",
                    "2025-01-09 14:05:00",
                    timestamp + "Z",
                ]
            ),
            status=self.maybe(["succeeded", "Succeeded", "failed"]),
        )
        payload |= {
            "issuer_region": self.maybe(["north", "North", "offshore"]),
            "Amount": "x",
            "meta": {"amount": 1},
        }
        return json.dumps(
            {name: value for name, value in payload.items() if self.random() > 0.05}
        )

    def delivery(self, delivery_id):
        return webhook(
            delivery_id,
            self.maybe(range(200, 260), 0.05),
            self.order_id(),
            self.body(),
            self.time(0),
        )

    def exported_order(self, order_id):
        epochs = {
            name: self.choice(_EPOCH_VALUES)
            for name in ("created_epoch", "updated_epoch")
        }
        return self.order(order_id) | epochs

    def rule(self, policy_name, rule_order):
        tests = [
            "no_payment",
            "status_is",
            "status_is",
            "no_ship_date",
            "no_delivery_date",
            "no_shipping_dates",
            "",
        ]
        return dict(
            policy_name=policy_name,
            rule_order=rule_order,
            rule_test=self.choice(tests),
            rule_value=self.maybe(["cancelled", "placed", "Completed"], 0.3),
            revenue_category=self.choice(["recognisable", "deferred", "written_off"]),
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    fake = _RandomRecordFactory(seed)
    rate_keys = [
        (currency, rate_type, day)
        for currency in ("GBP", "EUR", "USD")
        for rate_type in ("spot", "hedged")
        for day in ("2024-02-01", "2024-03-10", "2024-03-31", "2024-12-31")
    ]
    return {
        "raw_orders": [fake.order(order_id) for order_id in ORDER_IDS],
        "raw_payments": fake.with_repeats(
            [fake.payment(payment_id) for payment_id in range(1, 231)]
        ),
        "raw_refunds": fake.with_repeats(
            [fake.refund(refund_id) for refund_id in range(1, 141)]
        ),
        "raw_shipping": [fake.shipment(shipment_id) for shipment_id in range(1, 161)],
        "raw_order_changes": fake.with_repeats(
            [change_event(n, fake.order(fake.order_id())) for n in range(1, 201)]
        ),
        "raw_shipping_changes": fake.with_repeats(
            [
                change_event(n, fake.shipment(fake.maybe(range(140, 180))))
                for n in range(1, 81)
            ]
        ),
        "payment_webhooks": [
            fake.delivery(delivery_id) for delivery_id in range(1, 201)
        ],
        "raw_order_backfill": fake.with_repeats(
            [fake.exported_order(order_id) for order_id in range(1, 121)]
        ),
        "fx_rates": [
            dict(
                currency=currency,
                rate_type=rate_type,
                rate_date=day,
                usd_rate=f"{fake.uniform(1, 2):.6f}",
            )
            for currency, rate_type, day in fake.sample(rate_keys, 18)
        ],
        "recognition_rules": [
            fake.rule(name, rank)
            for name in "abcde"
            for rank in fake.sample(range(-5, 9), 4)
        ],
    }
