"""Land raw input alongside the warehouse tables for validation and scoring before it is loaded."""

from nightledger.model import SCHEMAS, SOURCE_ENTITIES
from nightledger.sources.inbox import FILE_PATTERNS, Inbox, read_deliveries
from nightledger.sources.operational import Source
from nightledger.storage.warehouse import Draft


def land_inbox(draft: Draft, inbox: Inbox) -> None:
    """Overwrite the three inbox tables from the pending files, leaving the files in place."""
    deliveries = inbox.deliveries()
    for kind in FILE_PATTERNS:
        if matching_deliveries := [
            delivery for delivery in deliveries if delivery.paths(kind)
        ]:
            draft.replace(kind, read_deliveries(matching_deliveries, kind))
        else:
            draft.attach(kind, SCHEMAS[kind])


def land_source(draft: Draft, source: Source) -> None:
    """Overwrite the three source tables with full snapshots."""
    for entity in SOURCE_ENTITIES:
        draft.replace(entity.source, source.table(entity))
