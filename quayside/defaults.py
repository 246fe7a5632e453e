"""Default dates and run timestamps for jobs.

Batch jobs never read the system clock, so runs are reproducible. All times are UTC.
"""

from datetime import date, datetime

RUN_AT = datetime(2025, 1, 15, 6)

# Successive runs of the incremental jobs. Each ingests the order files that landed since the previous run.
RUNS = (
    datetime(2023, 7, 1, 6),
    datetime(2024, 1, 1, 6),
    datetime(2024, 7, 1, 6),
    RUN_AT,
)

# The run after which an archive warehouse is no longer refreshed.
ARCHIVE_RUN = RUNS[1]

# Models are trained on orders before this date and score the rest.
TRAINING_CUTOFF = date(2024, 7, 1)

FORECAST_START = date(2025, 1, 1)
