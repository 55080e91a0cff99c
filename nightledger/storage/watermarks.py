"""The watermark table, which tracks the latest loaded timestamp for each source."""

from collections.abc import Mapping
from datetime import datetime

from nightledger.model import LoadRefused
from nightledger.operators.rows import literal_rows
from nightledger.storage.warehouse import Draft, Snapshot

WATERMARKS_TABLE = "watermarks"
WATERMARKED_SOURCES = ("cards", "accounts", "clients", "blacklist", "transactions")


def read_watermarks(snapshot: Snapshot) -> dict[str, datetime]:
    """Return the watermark for each of the five sources."""
    if WATERMARKS_TABLE not in snapshot:
        raise LoadRefused(
            "the warehouse has no watermarks; create it with init or adopt first"
        )
    return dict(snapshot[WATERMARKS_TABLE].collect())


def seed_watermarks(draft: Draft, initial_watermark: datetime) -> None:
    """Initialize all sources with the same watermark."""
    _write_watermarks(draft, dict.fromkeys(WATERMARKED_SOURCES, initial_watermark))


def update_watermarks(
    draft: Draft, latest_by_source: Mapping[str, datetime | None]
) -> None:
    """Set each watermark to the latest loaded timestamp. ``None`` (no new data) leaves it unchanged."""
    updates = {
        source: timestamp
        for source, timestamp in latest_by_source.items()
        if timestamp is not None
    }
    if updates:
        _write_watermarks(draft, read_watermarks(draft) | updates)


def _write_watermarks(draft: Draft, watermarks: Mapping[str, datetime]) -> None:
    schema = "source_name string, last_update_dttm timestamp_ntz"
    draft.replace(
        WATERMARKS_TABLE, literal_rows(draft.spark, watermarks.items(), schema)
    )
