"""A resumable export, partitioned and checkpointed by year."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.operators.examples import build_labelled_examples, training_line_column
from jamline.settings import DEFAULT_SETTINGS, ExportSettings, SettingError, TimeWindow
from jamline.sources.filesystem import SharedPath
from jamline.sources.line_folders import PartitionedTextOutput
from jamline.sources.scratch import resolve_output_path
from jamline.sources.tables import load_inputs


class YearlyExport:
    """A single run of a resumable export to the text partitions ``path/year=YYYY``.

    Checkpoints in ``path/_finished`` record which run completed each year. A later run skips those years and
    overwrites any partial output that an interrupted run left in the other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: ExportSettings = DEFAULT_SETTINGS,
    ):
        self._settings = settings
        self._folders = PartitionedTextOutput(spark, path, "year")
        self._records = SharedPath(spark, path) / "_finished"
        checkpoint_files = [
            name for name in self._records.names() if name.endswith(".json")
        ]
        checkpoints = [
            json.loads((self._records / name).read_text()) for name in checkpoint_files
        ]
        if mismatched_settings := {
            checkpoint["settings"] for checkpoint in checkpoints
        } - {repr(settings)}:
            raise SettingError(
                "bad_option",
                f"this export was begun with other settings: {mismatched_settings.pop()}",
            )
        self.finished: dict[int, int] = {
            checkpoint["year"]: checkpoint["run_no"] for checkpoint in checkpoints
        }
        self._run_no = max(self.finished.values(), default=0) + 1

    @property
    def pending(self) -> list[int]:
        """The years in the time window that have not been completed, in ascending order."""
        return [
            year
            for year in self._settings.window.by_year()
            if year not in self.finished
        ]

    def run(self, readings: DataFrame, top_speeds: DataFrame) -> list[int]:
        """Export the pending years in a single scan of the readings and return the years exported."""
        pending_years = self.pending
        if pending_years:
            staging_dir = self.draft(readings, top_speeds)
            for year in pending_years:
                self.write_year(staging_dir, year)
                self.record_year(year)
        return pending_years

    def draft(self, readings: DataFrame, top_speeds: DataFrame) -> SharedPath:
        """Write the lines for the pending years to a staging directory. Requires at least one pending year."""
        year_windows = self._settings.window.by_year()
        years = self.pending
        settings = self._settings.within(
            TimeWindow(year_windows[years[0]].start, year_windows[years[-1]].end)
        )
        examples = build_labelled_examples(readings, top_speeds, settings).withColumn(
            "year", F.year("measured_at")
        )
        return self._folders.draft(
            examples.filter(F.col("year").isin(years)).select(
                training_line_column(settings), "year"
            )
        )

    def write_year(self, staging_dir: SharedPath, year: int) -> None:
        """Publish a staged year to its output partition."""
        self._folders.publish(staging_dir, year)

    def record_year(self, year: int) -> None:
        """Write a durable checkpoint marking the year as completed by this run."""
        checkpoint = {
            "year": year,
            "run_no": self._run_no,
            "settings": repr(self._settings),
        }
        (self._records / f"{year}.json").publish_text(json.dumps(checkpoint))
        self.finished[year] = self._run_no

    def lines(self) -> DataFrame:
        """Return ``year``, ``run_no`` and ``line`` for the completed years."""
        run_no_by_year = F.create_map(
            *(F.lit(value) for item in self.finished.items() for value in item)
        )
        year = F.col("year").cast("int")
        lines = self._folders.read().filter(year.isin(list(self.finished)))
        return lines.select(
            year, run_no_by_year.cast("map<int, int>")[year].alias("run_no"), "line"
        )


def export_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Export the archive by year, resuming any incomplete export to the same target."""
    yearly_export = YearlyExport(
        spark, resolve_output_path(spark, target, "yearly"), settings
    )
    yearly_export.run(*load_inputs(spark, data_dir))
    return yearly_export.lines()
