"""Default date parameters for jobs.

The dates are fixed rather than read from the system clock, so that job results are reproducible.
"""

from datetime import date

LOAD_DATE = date(2026, 12, 1)
BACKLOG_LOAD_DATE = date(2026, 12, 29)
ARCHIVE_CUTOFF = date(2024, 1, 1)
ROLLBACK_CUTOFF = date(2025, 12, 31)
SNAPSHOT_DAY = date(2024, 12, 31)

# Inclusive date range of the calendar dimension.
CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# Inclusive date range of the extended calendar dimension.
EXTENDED_START = date(2021, 1, 1)
EXTENDED_END = date(2027, 12, 31)
