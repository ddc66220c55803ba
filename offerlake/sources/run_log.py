"""Event log that records the start and end of each step in a pipeline run."""

from __future__ import annotations

import json
import logging
import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from offerlake import schemas
from offerlake.frames import create_empty_df
from offerlake.functions.times import utc_now
from offerlake.operators.runs import ERROR, SKIPPED, START, SUCCESS
from offerlake.sources.folder import Folder

logger = logging.getLogger(__name__)


@dataclass
class Step:
    """The outcome to record when a running step ends, unless it raises."""

    status: str = SUCCESS
    error_details: str | None = None

    def skip(self) -> None:
        """Mark the step as skipped because there was nothing to process."""
        self.status = SKIPPED

    def fail(self, details: str) -> None:
        """Mark the step as failed without aborting the run."""
        self.status, self.error_details = ERROR, details


class RunLog:
    """Event log for one run. Each event is written immediately as a JSON file to survive crashes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Event ids increment from here; the nanosecond gap between runs is wide enough to avoid overlap.
        self.run_id = time.time_ns()
        self.failed_steps: list[str] = []
        self.raised: list[BaseException] = []
        self._spark = spark
        self._event_ids = count(self.run_id)
        self._folder = Folder(spark, f"{path}/{self.run_id}")

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Record the enclosed block as a step. Exceptions are logged and re-raised."""
        step = Step()
        self._record(name, START)
        try:
            yield step
        except BaseException as error:
            step.fail(traceback.format_exc())
            self.raised.append(error)
            raise
        finally:
            self._record(name, step.status, step.error_details)

    def events(self) -> DataFrame:
        """Return the events logged so far for this run."""
        return read_run_events(self._spark, self._folder.path)

    def _record(
        self, step_name: str, event_type: str, error_details: str | None = None
    ) -> None:
        if event_type == ERROR:
            self.failed_steps.append(step_name)
            logger.warning("step %s failed: %s", step_name, error_details)
        event = {
            "event_id": next(self._event_ids),
            "run_id": self.run_id,
            "step_name": step_name,
            "event_type": event_type,
            "event_time": utc_now().isoformat(timespec="microseconds"),
            "error_details": error_details,
        }
        self._folder.publish_text(f"{event['event_id']}.json", json.dumps(event))


def read_run_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events of all runs logged under `path`."""
    if not Folder(spark, path).names():
        return create_empty_df(spark, schemas.RUN_EVENTS)
    return spark.read.schema(schemas.RUN_EVENTS).json(path, recursiveFileLookup=True)


def run_events_sql(spark: SparkSession, path: str) -> str:
    """Build a query that reads the events logged under `path` at query time.

    The glob must match at least one path, so an empty log is seeded with a placeholder run.
    """
    if not Folder(spark, path).names():
        Folder(spark, f"{path}/0").publish_text("0.json", "")
    path_glob = f"{path}/*".replace("`", "``")
    return f"SELECT inline(array(from_json(value, '{schemas.RUN_EVENTS}'))) FROM text.`{path_glob}`"
