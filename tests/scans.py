"""Test helpers for tracking which data a job scans and how often."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented each time a row is read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the event log record of each task run inside the block."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), uri, conf
    )
    listener.start()
    context.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    tasks.extend(event for event in events if "Task Metrics" in event)


def filter_sort_tasks(tasks: list[dict]) -> list[dict]:
    """Return the logged tasks that ran a sort."""
    return [
        task
        for task in tasks
        if any(
            metric["Name"] == "sort time"
            for metric in task["Task Info"]["Accumulables"]
        )
    ]


@contextmanager
def unreadable(folders: Iterable[Path]):
    """Temporarily corrupt the data files in the given directories so that any job reading them fails."""
    original_contents = {
        file: file.read_bytes() for folder in folders for file in folder.glob("part-*")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
