"""Jobs that publish CSV files for a BI tool."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from promptmill.operators.summary import summarize
from promptmill.operators.tidy import tidy
from promptmill.operators.time_order import rank_by_time, sort_by_time
from promptmill.plans.dashboard import ALL_STAGES, build_dashboard, validate_stages
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.sources.csv_export import CsvExport, output_file_count
from promptmill.sources.fields import DEFAULT_LOG_FORMAT, LogFormat
from promptmill.sources.loading import load_csv_logs
from promptmill.sources.store import VersionedTable


@dataclass(frozen=True)
class ExportResult:
    """The outputs of :func:`export_dashboard`, read back from storage."""

    csv_folder: str
    rows: DataFrame
    quarantined: DataFrame
    kpis: DataFrame | None


def export_dashboard(
    spark: SparkSession,
    source: str,
    destination: str,
    stages: Collection[str] = ALL_STAGES,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
) -> ExportResult:
    """Load the CSV logs at ``source``, enrich them and publish the dashboard CSV.

    Writes three tables under ``destination``: ``log`` with the typed and the quarantined records,
    ``dashboard/current`` with the CSV files, and ``kpis`` with the summary of those rows. The
    summary depends on every stage, so it is omitted if any stage is skipped.
    """
    validate_stages(stages)
    load_result = load_csv_logs(spark, source, f"{destination}/log", strict, log_format)
    export = CsvExport(spark, f"{destination}/dashboard")
    dashboard_df = _publish(load_result.accepted(), export, stages, rules)
    kpis = None
    if set(stages) == set(ALL_STAGES):
        kpi_table = VersionedTable(spark, f"{destination}/kpis")
        kpi_table.replace(summarize(dashboard_df))
        kpis = kpi_table.read()
    return ExportResult(export.path, export.read(), load_result.quarantined(), kpis)


def publish_dashboard(
    log: DataFrame, destination: str, rules: Rules = DEFAULT_RULES
) -> CsvExport:
    """Publish the dashboard for a typed log to a stable path, replacing the previous export.

    A log that is missing a required column is rejected before anything is written.
    """
    export = CsvExport(log.sparkSession, destination)
    _publish(log, export, ALL_STAGES, rules)
    return export


def _publish(
    log: DataFrame, export: CsvExport, stages: Collection[str], rules: Rules
) -> DataFrame:
    """Publish the dashboard, materializing it once for range sampling, sorting and any summary."""
    dashboard_df = materialize_as_parquet(
        build_dashboard(log, stages, rules), "dashboard"
    )
    export.publish(sort_by_time(dashboard_df, output_file_count(log)))
    return dashboard_df


def export_tidy_log(log: DataFrame, destination: str) -> DataFrame:
    """Publish any table with a ``timestamp``, formatted and ranked by time, and read it back."""
    export = CsvExport(log.sparkSession, destination)
    export.publish(tidy(rank_by_time(log, output_file_count(log))))
    return export.read()
