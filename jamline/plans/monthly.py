"""A training set partitioned by month and refreshed incrementally as late and corrected reports arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.clock import wall_time, year_month
from jamline.functions.lines import line_count_aggs
from jamline.operators.examples import build_labelled_examples, training_line_column
from jamline.operators.readings import with_time
from jamline.plans.archive import Archive
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.line_folders import PartitionedTextOutput
from jamline.sources.scratch import resolve_output_path
from jamline.sources.tables import load_table


class MonthlyExport:
    """Text partitions at ``path/lines/year_month=...``, built from the latest reports stored in ``path/reports``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: ExportSettings = DEFAULT_SETTINGS,
    ):
        self._settings = settings
        # An affected month is re-exported in full, so finer partitioning of the reports would gain nothing.
        self._reports = Archive(spark, f"{path}/reports", divided_by="year_month")
        self.folders = PartitionedTextOutput(spark, f"{path}/lines", "year_month")

    def refresh(self, batch: DataFrame, top_speeds: DataFrame) -> list[str]:
        """Merge a batch of the feed, rewrite the months in which it has reports, and return those months.

        A month is left empty if corrections remove all its examples. After an interruption, retry the same batch.
        """
        window = self._settings.window
        report_month = year_month(F.col("measured_at"))
        in_exported_month = report_month.between(
            year_month(wall_time(window.start)), year_month(wall_time(window.end))
        )
        affected_months = self._reports.merge_dated(
            with_time(batch, window=None).filter(in_exported_month)
        )
        examples = build_labelled_examples(
            self._reports.read(affected_months), top_speeds, self._settings
        )
        staged = self.folders.draft(
            examples.select(training_line_column(self._settings), "year_month")
        )
        for month in affected_months:
            self.folders.publish(staged, month)
        return affected_months


def refresh_export_months(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = DEFAULT_SETTINGS,
    second_run_from: str = "2014-01-01",
    target: str | None = None,
) -> DataFrame:
    """Export the feed by month in two batches, split by arrival date, and report which months the second rewrote."""
    feed = load_table(spark, data_dir, "reading_feed")
    top_speeds = load_table(spark, data_dir, "max_velocities")
    in_second_batch = F.col("arrived_at") >= wall_time(
        datetime.fromisoformat(second_run_from)
    )
    monthly_export = MonthlyExport(
        spark, resolve_output_path(spark, target, "monthly"), settings
    )
    monthly_export.refresh(feed.filter(~in_second_batch), top_speeds)
    refreshed_months = monthly_export.refresh(feed.filter(in_second_batch), top_speeds)
    counts = monthly_export.folders.read().groupBy("year_month").agg(*line_count_aggs())
    return counts.withColumn("refreshed", F.col("year_month").isin(refreshed_months))
