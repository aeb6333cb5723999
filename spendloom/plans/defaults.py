"""Default timestamps for jobs.

Batch job functions default to fixed timestamps so their results are reproducible.
The CLI and scheduler entry points default to the current time.
"""

from datetime import UTC, datetime

RUN_TIME = datetime(2025, 4, 1, 6)
CHECK_TIME = datetime(2025, 4, 2, 12)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to the second."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)
