"""Load events by daily delivery. A delivery is all the raw events received on one date."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorlake.functions.columns import is_one_of
from sensorlake.functions.times import is_on_dates
from sensorlake.plans.maintenance.arrivals import classify_incoming_events
from sensorlake.plans.silver.events import parse_event_timestamps
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.schemas import LOAD_DATE
from sensorlake.sources.filesystem import list_names, write_note
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import distinct_values

# A long backlog is loaded in checkpointed batches, so an interruption loses little work.
DELIVERIES_PER_STEP = 31


@dataclass(frozen=True)
class DeliveryLedger:
    """Tracks which deliveries a ``job`` has loaded into a silver layer.

    The ledger is stored in the event table's directory, so a full rebuild resets it.
    """

    silver: SilverLayer
    job: str

    @property
    def location(self) -> str:
        """The directory for the job's ledger and any other state that a rebuild should reset."""
        return f"{self.silver.events.location}/_{self.job}"

    def finished(self) -> list[date]:
        """Return the sorted dates of the completed deliveries."""
        marker_names = list_names(self.silver.spark, f"{self.location}/finished")
        return sorted(map(date.fromisoformat, marker_names))

    def record(self, deliveries: list[date]) -> None:
        """Mark deliveries as completed, earliest first, so an interruption leaves no gaps."""
        for delivery in sorted(deliveries):
            write_note(
                self.silver.spark, f"{self.location}/finished/{delivery}", "loaded"
            )

    def brought_by(self, raw_events: DataFrame, deliveries: list[date]) -> DataFrame:
        """Return the events first received in the given deliveries.

        ``is_new`` is false for any that an interrupted run has already stored.
        """
        incoming = parse_event_timestamps(
            raw_events.filter(is_on_dates("received_at", deliveries))
        )
        events = classify_incoming_events(incoming, self.silver.events.read())
        return events.filter(is_one_of(LOAD_DATE, deliveries))

    def store(self, events: DataFrame) -> None:
        """Append the events flagged ``is_new`` without modifying existing files."""
        self.silver.events.append(
            self.silver.as_stored(events.filter("is_new"), self.job)
        )

    def load(
        self,
        raw_events: DataFrame,
        through: date | None,
        process_batch: Callable[[DataFrame, list[date]], None],
    ) -> list[date]:
        """Run ``process_batch`` on pending deliveries up to ``through``, batched in date order."""
        self.silver.open_for_events()
        unloaded_events = raw_events.filter(
            ~is_on_dates("received_at", self.finished())
        )
        received_dates = distinct_values(
            unloaded_events, col("received_at").cast("date")
        )
        pending = [
            delivery
            for delivery in received_dates
            if through is None or delivery <= through
        ]
        for start in range(0, len(pending), DELIVERIES_PER_STEP):
            batch = pending[start : start + DELIVERIES_PER_STEP]
            process_batch(
                materialise(self.brought_by(raw_events, batch), "arrivals"), batch
            )
            self.record(batch)
        return pending
