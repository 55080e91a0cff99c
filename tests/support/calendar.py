"""Reference dates for the sample tables and synthetic bank datasets."""

from datetime import datetime

from nightledger.storage import calendar

SAMPLE_WATERMARK = datetime(2025, 3, 31)
SAMPLE_RUN_TIME = datetime(2025, 4, 1)
SAMPLE_CALENDAR = {
    calendar.WATERMARK_ENV_VAR: SAMPLE_WATERMARK.isoformat(),
    calendar.RUN_TIME_ENV_VAR: SAMPLE_RUN_TIME.isoformat(),
    calendar.COMPARISON_TIME_ENV_VAR: "2025-04-05",
    calendar.RETENTION_CUTOFF_ENV_VAR: "2025-03-15",
}
