"""Default reporting dates for the ``run_*`` jobs. The underlying functions accept arbitrary dates."""

from datetime import date, datetime

from tillhouse.functions.dates import Period

TRADING_PERIOD = Period(date(2023, 1, 1), date(2024, 12, 31))

# Start of the day after the trading period, used as the recency reference date and the load timestamp.
AS_OF = date(2025, 1, 1)
LOADED_AT = datetime(2025, 1, 1)

# Train/test cutoff: customer models are trained on sales before this date and evaluated on later sales.
MID_YEAR = date(2024, 7, 1)

THIRD_QUARTER = Period(MID_YEAR, date(2024, 9, 30))
PEAK_QUARTER = Period(date(2024, 10, 1), date(2024, 12, 31))

# Sales that arrived at or after this timestamp were not included in the last monthly close.
LAST_CLOSE = datetime(2024, 12, 1)
