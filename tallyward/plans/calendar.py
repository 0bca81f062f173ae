"""Default job dates for the 2024 year-end review. Jobs never read the system clock."""

from datetime import date, datetime

PERIOD_END = date(2024, 12, 31)

# Reference time for freshness checks and open alerts.
AS_OF = datetime(2025, 1, 4, 18)

# Incorrect charges are refunded once February's refunds and disputes are known.
PAYOUT_DAY = datetime(2025, 3, 1)

# Predictive models are trained on the first three quarters and evaluated on the fourth.
TRAINING_CUTOFF = date(2024, 10, 1)

# The forecast is backtested on the last four weeks of the year.
FORECAST_ORIGIN = date(2024, 12, 3)
