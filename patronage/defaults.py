"""Default dates and pull timestamps for the named queries.

They are fixed rather than read from the system clock, so query results are reproducible.
Scheduled jobs do not use these defaults: they always take their timestamp and date as arguments.
"""

from datetime import date

# The six-month reporting period, and the earliest month end in the segment history.
PERIOD_START = date(2024, 1, 1)
AS_OF = date(2024, 6, 30)
FIRST_MONTH_END = date(2023, 1, 31)

# Pull timestamps for the two simulated nightly runs, and the last complete day before the first.
FIRST_PULL = "20240715T030000"
SECOND_PULL = "20240716T030000"
FIRST_PULL_AS_OF = date(2024, 7, 14)

# The simulated rollback reverts pulls at or after this timestamp.
FIRST_FAULTY_PULL = "20240616T000000"
