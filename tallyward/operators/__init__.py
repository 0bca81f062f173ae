"""Business logic, implemented as DataFrame transformations.

Argument naming conventions: `orders`, `payments`, `refunds` and `shipping` are staged feeds, `settled` has one
settlement per order, `ledger` is the order ledger, `revenue` is the ledger with revenue classifications, and
`sales` holds its recognisable rows in full detail.

Unless a result is grouped by currency, its totals sum across currencies without conversion.
"""
