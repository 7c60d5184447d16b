"""Default reporting dates for jobs and reports, used when the caller provides none.

The library never reads the wall clock, so results are reproducible.
The CLI passes the current time to the jobs it starts.
"""

from datetime import date, datetime

from martwright.functions.times import Period

PROJECT_ID = "org-101-marts-prod"

RUN_TIMESTAMP = datetime(2024, 7, 1, 6, 5)
TODAY = RUN_TIMESTAMP.date()

FIRST_DAY = date(2023, 10, 1)
WATERMARK = date(2024, 6, 28)
FEED_END = date(2024, 7, 4)
MONTH_AGO = date(2024, 6, 1)
RETENTION_CUTOFF = date(2024, 1, 1)
TRAINING_END = date(2024, 4, 1)

REBUILD_WINDOW = Period(date(2024, 2, 29), TODAY)
PUBLISHED_DAYS = Period(FIRST_DAY, WATERMARK)
FEED_DAYS = Period(FIRST_DAY, FEED_END)
COMPLETE_MONTHS = Period(FIRST_DAY, TODAY)
CLOSED_MONTH = Period(date(2024, 1, 1), date(2024, 2, 1))
BASELINE_QUARTER = Period(FIRST_DAY, date(2024, 1, 1))
LEARNING_DAYS = Period(FIRST_DAY, date(2024, 5, 31))
