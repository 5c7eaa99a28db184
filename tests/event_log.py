"""Read physical plans and shuffle metrics from the test session's Spark event log."""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_SHUFFLE_METRICS = {
    "internal.metrics.shuffle.write.recordsWritten": "rows",
    "internal.metrics.shuffle.write.bytesWritten": "bytes",
}


class EventLog:
    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        (self._path,) = Path(self._context.getConf().get("spark.eventLog.dir")).glob(
            "local-*"
        )
        self._position = 0
        self._plans: dict[str, list[dict]] = defaultdict(list)

    @contextmanager
    def recording(self) -> Iterator[str]:
        """Tag the jobs run in the block by this thread and any threads or streams it starts."""
        tag = uuid.uuid4().hex
        self._context.addJobTag(tag)
        try:
            yield tag
        finally:
            self._context.removeJobTag(tag)

    @contextmanager
    def shuffled(self) -> Iterator[Counter[str]]:
        """Yield a counter of ``rows`` and ``bytes`` shuffled in the block, populated on exit."""
        listener_bus = self._context._jsc.sc().listenerBus()
        totals = Counter()
        listener_bus.waitUntilEmpty(120_000)
        start_offset = self._path.stat().st_size
        yield totals
        listener_bus.waitUntilEmpty(120_000)
        with self._path.open("rb") as log:
            log.seek(start_offset)
            for line in (
                line for line in log if b"SparkListenerStageCompleted" in line[:100]
            ):
                for metric in json.loads(line)["Stage Info"]["Accumulables"]:
                    if metric.get("Name") in _SHUFFLE_METRICS:
                        totals[_SHUFFLE_METRICS[metric["Name"]]] += int(metric["Value"])

    def plans(self, tag: str) -> list[dict]:
        """Return the physical plan of each SQL execution with the given tag, including writes."""
        self._context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with self._path.open("rb") as log:
            log.seek(self._position)
            for line in (line for line in log if line.endswith(b"\n")):
                self._position += len(line)
                if b"SQLExecutionStart" in line[:100]:
                    event = json.loads(line)
                    for job_tag in (
                        job_tag
                        for job_tag in event["jobTags"]
                        if len(job_tag) == len(tag)
                    ):
                        self._plans[job_tag].append(event["sparkPlanInfo"])
        return self._plans.pop(tag)


def steps(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from steps(child)


def find_unscalable_operators(plans: list[dict]) -> list[str]:
    """Find all-pairs joins, row-wise Python UDFs and unaggregated single-partition shuffles."""

    def is_unscalable(node: dict) -> bool:
        if node["simpleString"].startswith("Exchange SinglePartition"):
            return "partial_" not in node["children"][0]["simpleString"]
        return node["nodeName"] in UNSCALABLE_OPERATORS

    return [
        node["simpleString"]
        for plan in plans
        for node in steps(plan)
        if is_unscalable(node)
    ]
