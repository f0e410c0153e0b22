"""Scheduled pipeline: collect, ingest to bronze, flatten to silver, aggregate to gold, then load and export."""

import logging
import time
from collections.abc import Callable, Collection

from presslake.operators.enrichment import EventOptions
from presslake.operators.gold import TOP_LIMIT
from presslake.plans.gold import build_gold
from presslake.plans.silver import merge_into_silver
from presslake.plans.warehouse import export_dashboard, load_gold
from presslake.sources.files import Location
from presslake.sources.lake import LATEST_SNAPSHOT_FILE, read_snapshots
from presslake.sources.locks import only_run
from presslake.sources.topics import FolderTopic, Topic
from presslake.sources.warehouse import Warehouse
from presslake.streaming.bronze import BronzeWriter
from presslake.streaming.collector import (
    STREAM_POLL_LIMIT,
    STREAM_EVENT_OPTIONS,
    Collector,
)

log = logging.getLogger(__name__)

STAGES = ("collect", "bronze", "silver", "gold", "warehouse")
RETRY_DELAY_SECONDS = 120


class HourlyPipeline:
    """Five-stage pipeline over one lake directory. Each stage reads only the previous stage's persisted output.

    Rerunning a stage never double-counts an article, so an interrupted run is safe to restart.
    If no ``topic`` is given, messages use a file-based topic in the lake.
    """

    def __init__(
        self,
        data_dir: str,
        lake: Location,
        topic: Topic | None = None,
        poll_limit: int = STREAM_POLL_LIMIT,
        top_limit: int = TOP_LIMIT,
        options: EventOptions = STREAM_EVENT_OPTIONS,
        with_journal: bool = False,
    ):
        self.lake = lake
        self.topic = topic or FolderTopic(lake / "topic")
        self.top_limit = top_limit
        self.with_journal = with_journal
        self.collector = Collector(data_dir, lake / "collector", poll_limit, options)
        self.bronze = BronzeWriter(lake / "bronze", self.topic)
        self.silver = lake / "silver"
        self.gold = lake / "gold"
        self.warehouse = Warehouse(lake / "warehouse")
        self.dashboard = lake / "dashboard/data.json"

    def run(
        self, stages: Collection[str] = STAGES, retry_delay: float = RETRY_DELAY_SECONDS
    ) -> None:
        """Run ``stages`` in pipeline order. Retry a failed stage once and propagate the error if it fails again."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages: {sorted(unknown_stages)}")
        stage_runners = {
            "collect": lambda: self.collector.run(self.topic),
            "bronze": self.bronze.run,
            "silver": lambda: merge_into_silver(
                self.bronze.zone, self.silver, include_invalid=True
            ),
            "gold": lambda: build_gold(self.silver, self.gold, self.top_limit),
            "warehouse": self._load_latest,
        }
        with only_run(self.lake):
            for name in STAGES:
                if name in stages:
                    _run_with_retry(name, stage_runners[name], retry_delay)

    def _load_latest(self) -> None:
        latest_snapshot = self.gold / LATEST_SNAPSHOT_FILE
        export_dashboard(read_snapshots(latest_snapshot), self.dashboard)
        if violation := load_gold(
            latest_snapshot, self.warehouse, self.with_journal
        ).first():
            raise ValueError(
                f"the warehouse rejected the snapshot: {violation.rule} in {violation.table_name}"
            )


def _run_with_retry(name: str, stage: Callable[[], object], retry_delay: float) -> None:
    log.info("starting stage %s", name)
    try:
        stage()
    except Exception:
        log.exception(
            "stage %s failed and will be tried once more in %s seconds",
            name,
            retry_delay,
        )
        time.sleep(retry_delay)
        stage()
