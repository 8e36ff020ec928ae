"""Live state of a running ingest, kept where any process can read it.

Spark tells a listener about each stored batch and each ended query. The listener writes one small
file per topic at once, so a topic that fails shows up while the others go on.
"""

from __future__ import annotations

import json
import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from logflow.sinks.tables import TableLayout, path_exists, write_line
from logflow.streaming.ingest import IngestStatus

logger = logging.getLogger(__name__)

STATUS_SCHEMA = "topic STRING, status STRING, loaded BIGINT, error STRING"


class IngestMonitor(StreamingQueryListener):
    """Follows the queries it is told to ``expect``; ``read_status`` gives what it has seen."""

    def __init__(self, spark: SparkSession, layout: TableLayout):
        super().__init__()
        self.spark, self.layout = spark, layout
        self.expected: dict[str, IngestStatus] = {}
        self.by_run: dict[str, IngestStatus] = {}
        self.loaded: dict[str, int] = {}
        self.ended: dict[str, threading.Event] = {}

    def expect(self, query_name: str, status: IngestStatus) -> None:
        """Follow the query that will start under this name."""
        self.expected[query_name] = status
        self.loaded[status.topic] = 0
        self.ended[status.topic] = threading.Event()
        self._write(status.topic, "running")

    def onQueryStarted(self, event) -> None:
        if event.name in self.expected:
            self.by_run[str(event.runId)] = self.expected[event.name]

    def onQueryProgress(self, event) -> None:
        """A batch counts as loaded once its progress is stored, which is when Spark reports it."""
        status = self.by_run.get(str(event.progress.runId))
        written = status.written.pop(event.progress.batchId, 0) if status else 0
        if written:
            self.loaded[status.topic] += written
            self._write(status.topic, "running")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        status = self.by_run.get(str(event.runId))
        if status:
            if event.exception:
                logger.error("ingest of topic %s failed: %s", status.topic, event.exception)
            self._write(status.topic, "failed" if event.exception else "completed", event.exception)
            self.ended[status.topic].set()

    def _write(self, topic: str, state: str, error: str | None = None) -> None:
        row = {"topic": topic, "status": state, "loaded": self.loaded[topic], "error": error}
        write_line(self.spark, self.layout.status_of(topic), json.dumps(row))

    def wait(self, seconds: float = 60) -> None:
        """Wait until the end of every followed query has been noted; Spark reports it a little later."""
        for topic, ended in self.ended.items():
            if not ended.wait(seconds):
                raise TimeoutError(f"the end of the ingest of topic {topic} was not reported")


def read_status(spark: SparkSession, layout: TableLayout) -> DataFrame:
    """(topic, status, loaded, error) of each topic as last reported: running, completed or failed."""
    folder = f"{layout.root}/_status"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.schema(STATUS_SCHEMA).json(folder)
