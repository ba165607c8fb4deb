"""Run a study: several jobs that share the same jam factor, feature list and time window."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.catalog import prepare_job
from jamline.functions.lines import line_count_aggs
from jamline.sources.scratch import resolve_output_path

_EXPORTS = (
    "export_with_quarantine",
    "export_per_sensor",
    "export_strict_files",
    "refresh_export_months",
)


def run_jobs_with_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    jam_factor: str = "0.4",
    features: str = "temperature;month;hour;registration",
    start: str = "2010-07-01T00:00:00",
    end: str = "2014-06-30T23:59:59",
    target: str | None = None,
) -> DataFrame:
    """Run four exports into ``target/<job>`` and the episode report with shared settings, and return counts per job."""
    shared_options = {
        "jam_factor": jam_factor,
        "features": features,
        "start": start,
        "end": end,
    }
    target = resolve_output_path(spark, target, "study")
    export_jobs = {
        name: prepare_job(name, **shared_options, target=f"{target}/{name}")
        for name in _EXPORTS
    }
    episodes = prepare_job("jam_episodes", **shared_options)(spark, data_dir)
    n_jams = F.coalesce(F.sum("n_times"), F.lit(0))
    job_counts = [
        episodes.select(
            F.lit("jam_episodes"), F.count("*"), n_jams, F.lit(None).cast("bigint")
        )
    ]
    for name, export_job in export_jobs.items():
        export_job(spark, data_dir)
        lines = spark.read.schema("line string").text(
            f"{target}/{name}/lines", recursiveFileLookup=True
        )
        n_tokens = F.coalesce(F.sum(F.regexp_count("line", F.lit(":"))), F.lit(0))
        job_counts.append(lines.select(F.lit(name), *line_count_aggs(), n_tokens))
    return reduce(DataFrame.union, job_counts).toDF(
        "job", "n_rows", "n_jams", "n_tokens"
    )
