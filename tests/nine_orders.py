"""Nine synthetic orders, one per order lifecycle scenario, small enough to reconcile by hand."""

from tests.feeds import failed_payment, order, payment, refund, shipment

TABLES = {
    "raw_orders": [
        order(1, "Completed", "100", "usd", "2024-01-10", "2024-01-12"),
        order(2, "completed", "200", "USD", "2024-01-31", "2024-02-03"),
        order(3, "confirmed", "80", "GBP", "2024-01-31", "2024-02-05"),
        order(4, "completed", "60", "EUR", "2024-02-06", "2024-02-07"),
        order(5, "cancelled", "50", "USD", "2024-02-07", "2024-02-08"),
        order(6, "placed", "40", "GBP", "2024-02-08", "2024-02-08"),
        order(7, "placed", "30", "USD", "2024-02-09", "2024-02-10"),
        order(8, "cancelled", "20", "EUR", "2024-02-10 10:01", "2024-02-10 09:59"),
        order(9, "completed", "70", "USD", "2024-02-11", "2024-02-12"),
    ],
    "raw_payments": [
        payment(12, 1, "SUCCEEDED", "100", "3.20", "2024-01-10"),
        payment(11, 1, "succeeded", "100", "3.20", "2024-01-10"),
        failed_payment(21, 2, amount="200"),
        payment(22, 2, "succeeded", "200", "6.10", "2024-01-31"),
        payment(31, 3, "succeeded", "80", None, "2024-02-01", "GBP"),
        payment(41, 4, "succeeded", "60", "2.04", "2024-02-07", "EUR"),
        payment(42, 4, "succeeded", "60", "2.04", "2024-02-06", "EUR"),
        payment(51, 5, "succeeded", "50", "1.75", "2024-02-07"),
        payment(61, 6, "succeeded", "40", "1.46", "2024-02-08", "GBP"),
        failed_payment(71, 7, amount="30"),
        failed_payment(72, 7, amount="30"),
        payment(91, 9, "succeeded", "75", "2.48", None),
        payment(92, 9, "succeeded", "70", "2.33", "2024-02-11", tried="2024-02-11"),
    ],
    "raw_refunds": [
        refund(1, 2, "50", "2024-02-15"),
        refund(2, 2, "25", "2024-03-02", "Completed"),
        refund(3, 3, "10", None, "pending", "GBP"),
        refund(4, 5, "30", "2024-02-09"),
        refund(5, 9, "70", "2024-02-20"),
    ],
    "raw_shipping": [
        shipment(1, 1, "2024-01-11", "2024-01-12"),
        shipment(2, 2, "2024-02-01", "2024-02-03"),
        shipment(3, 3, None, "2024-02-05"),
        shipment(4, 4, None, None),
        shipment(5, 6, "2024-02-09", "2024-02-11"),
        shipment(6, 9, "2024-02-12", None),
    ],
}

EXPECTED_BRIDGE = "835 -235 -50 -40 -60 -145 305 -11.63 293.37 -5.25"


def with_extra_rows(**rows):
    """Return a copy of ``TABLES`` with the given rows appended to each named feed."""
    return {
        feed: [*TABLES.get(feed, []), *rows.get(feed, [])] for feed in {*TABLES, *rows}
    }
