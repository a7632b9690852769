"""Default job dates, set for the first-half 2025 market review.

Every job takes its dates as arguments. To roll the standard reports forward to the next edition,
only this module needs to change.
"""

from datetime import date

from gridmarket.periods import DateRange, Period

REFERENCE_PERIOD = Period.of("reference", "2024-01-01", "2024-06-30")
CURRENT_PERIOD = Period.of("current", "2025-01-01", "2025-06-30")
REPORT_PERIODS = (REFERENCE_PERIOD, CURRENT_PERIOD)

# As-of date of the master list and resource-to-node mapping that define the fleet.
SNAPSHOT_DATE = date(2025, 6, 30)

YEAR_TO_DATE = DateRange.of("2025-01-01", "2025-07-01")
HISTORY = DateRange.of("2024-01-01", "2025-07-01")
FLEET_HISTORY = DateRange.of("2021-01-01", "2025-07-01")
