"""Default cutoffs that table jobs use to split the rating log by arrival time."""

from datetime import datetime, timezone

# Ratings received at or after this time form the holdout set.
HOLDOUT_START = datetime(2024, 11, 1, tzinfo=timezone.utc)

# Ratings received at or after this time form the incremental batch for stored models and lists.
REFRESH_START = datetime(2024, 12, 1, tzinfo=timezone.utc)

# Splits the year into two halves for model comparison.
MIDYEAR = datetime(2024, 7, 1, tzinfo=timezone.utc)
