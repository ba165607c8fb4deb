"""Export with per-outcome metrics, publishing nothing if too many readings are rejected."""

from collections import Counter
from dataclasses import asdict, astuple, dataclass, fields

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jamline.operators.examples import (
    LABELLED,
    OUTSIDE_WINDOW,
    REJECTION_REASONS,
    label_outcomes,
    training_line_column,
    with_outcome,
)
from jamline.settings import ExportSettings, SettingError
from jamline.sources.filesystem import SharedPath
from jamline.sources.training_text import write_lines

DEFAULT_MAX_LOSS_RATIO = 0.25


@dataclass(frozen=True)
class ExportMetrics:
    """Reading counts by outcome for one export. Each reading is counted once, under the first outcome that applies."""

    n_read: int
    n_bad_ts: int
    n_outside: int
    n_bad_velocity: int
    n_no_maximum: int
    n_labelled: int
    n_lines: int

    def __str__(self) -> str:
        return ", ".join(
            f"{name.removeprefix('n_')} {count}" for name, count in asdict(self).items()
        )


class LossThresholdExceededError(RuntimeError):
    """Raised when an export rejects too many readings and publishes nothing. ``account`` holds its metrics."""

    def __init__(self, metrics: ExportMetrics):
        super().__init__(f"too many readings cannot be labelled: {metrics}")
        self.account = metrics


def export_with_metrics(
    readings: DataFrame,
    top_speeds: DataFrame,
    settings: ExportSettings,
    target: str,
    max_loss_ratio: float = DEFAULT_MAX_LOSS_RATIO,
) -> ExportMetrics:
    """Write the training set to a new text directory, collecting metrics in the same pass.

    A reading is rejected if it is neither labelled nor outside the window. If the rejected fraction of all readings
    exceeds ``max_loss_ratio`` (zero in strict mode), the target is not created and ``LossThresholdExceededError``
    is raised.
    """
    if not 0 <= max_loss_ratio <= 1:
        raise SettingError(
            "bad_option",
            f"the allowed share of lost readings must be from 0 to 1, not {max_loss_ratio}",
        )
    target_path = SharedPath(readings.sparkSession, target)
    target_path.require_new()
    staging_path = target_path.parent.new_temporary_folder("_draft") / "lines"

    outcome = F.col("outcome")
    observation = Observation()
    counters = [
        F.count_if(outcome == name).alias(name)
        for name in (*REJECTION_REASONS, OUTSIDE_WINDOW, LABELLED)
    ]
    n_lines = F.sum(F.when(outcome == LABELLED, F.size("top_speeds"))).alias("lines")
    observed = with_outcome(readings, top_speeds, settings).observe(
        observation, *counters, n_lines
    )
    examples = label_outcomes(observed, settings).filter(outcome == LABELLED)
    write_lines(examples.select(training_line_column(settings)), str(staging_path))

    counts = Counter({name: count or 0 for name, count in observation.get.items()})
    n_rejected = sum(counts[name] for name in REJECTION_REASONS)
    n_read = n_rejected + counts[OUTSIDE_WINDOW] + counts[LABELLED]
    within_threshold = n_rejected <= (0 if settings.strict else max_loss_ratio * n_read)
    metrics = ExportMetrics(
        n_read=n_read,
        n_bad_ts=counts["bad_ts"],
        n_outside=counts[OUTSIDE_WINDOW],
        n_bad_velocity=counts["bad_velocity"],
        n_no_maximum=counts["no_maximum"] + counts["bad_maximum"],
        n_labelled=counts[LABELLED],
        n_lines=counts["lines"] if within_threshold else 0,
    )
    if not within_threshold:
        raise LossThresholdExceededError(metrics)
    staging_path.move_to(target_path)
    return metrics


def report_exports(
    readings: DataFrame,
    top_speed_tables: list[DataFrame],
    settings: ExportSettings,
    target: str,
    max_loss_ratio: float,
) -> DataFrame:
    """Export once per top-speed table to ``target/run=N``; return each run's ``run_no``, ``status`` and metrics."""
    runs = []
    for run_no, top_speeds in enumerate(top_speed_tables, start=1):
        try:
            metrics = export_with_metrics(
                readings, top_speeds, settings, f"{target}/run={run_no}", max_loss_ratio
            )
            runs.append((run_no, "written", *astuple(metrics)))
        except LossThresholdExceededError as error:
            runs.append((run_no, "failed", *astuple(error.account)))
    metrics_schema = ", ".join(
        f"{field.name} bigint" for field in fields(ExportMetrics)
    )
    return readings.sparkSession.createDataFrame(
        runs, f"run_no int, status string, {metrics_schema}"
    )
