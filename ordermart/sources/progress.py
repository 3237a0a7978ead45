"""Progress tracking for the incremental transform of the raw log."""

from datetime import datetime

from ordermart.entities import Entity
from ordermart.functions.times import from_epoch_micros, to_epoch_micros
from ordermart.sources.files import Location
from ordermart.sources.journal import Journal
from ordermart.sources.warehouse import Warehouse


class HighWaterMark:
    """One entity's high-water mark on ``ingested_at``.

    A batch's upper bound is recorded before the load starts and again after it completes. A run that
    finds only the start entry retries exactly that batch.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self._journal = Journal(
            Location(warehouse.spark, warehouse.path) / "progress" / entity.name
        )

    def loaded_until(self) -> datetime | None:
        """Return the ingestion timestamp up to which events have been loaded into the warehouse."""
        return self._latest("loaded")

    def unfinished_until(self) -> datetime | None:
        """Return the upper bound of the batch that started but did not complete, if any."""
        started_until = self._latest("begun")
        return started_until if started_until != self.loaded_until() else None

    def begin(self, until: datetime) -> None:
        self._journal.record(begun=to_epoch_micros(until))

    def advance(self, until: datetime) -> None:
        self._journal.record(loaded=to_epoch_micros(until))

    def _latest(self, key: str) -> datetime | None:
        micros = self._journal.state().get(key)
        return None if micros is None else from_epoch_micros(micros)
