"""Run the dashboard jobs on a directory of tables. Exports are written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.plans.dashboard import build_dashboard, dashboard_kpis
from promptmill.plans.export import export_dashboard, export_tidy_log, publish_dashboard
from promptmill.plans.user_sample import export_user_sample
from promptmill.scaling.scratch import create_scratch_dir, materialize_as_parquet
from promptmill.schema import LOG_COLUMNS, REQUIRED_COLUMNS
from promptmill.sources.replay import unpack_files
from promptmill.sources.tables import read_feed, read_log, read_table


def bi_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the 53-column dashboard table from the typed log."""
    return build_dashboard(read_log(spark, tables_dir))


def bi_dataset_chosen_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a reduced dashboard table: the required log columns plus time and text features."""
    log = read_log(spark, tables_dir).select(*REQUIRED_COLUMNS)
    return build_dashboard(log, stages=("cleaning", "time", "text"))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the headline KPIs of the dashboard table as a single row."""
    return dashboard_kpis(read_log(spark, tables_dir))


def bi_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-to-end job on the archived CSV exports, and read the published CSV back."""
    landing_dir = create_scratch_dir(spark, "landing")
    unpack_files(read_table(spark, tables_dir, "prompt_log_files"), landing_dir)
    return export_dashboard(
        spark, landing_dir, create_scratch_dir(spark, "export")
    ).rows


def bi_publish_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the log's dashboard, overwrite it with the feed's, and read it back each time."""
    destination = create_scratch_dir(spark, "export")
    logs = read_log(spark, tables_dir), read_feed(spark, tables_dir).select(
        *LOG_COLUMNS
    )
    snapshots = []
    for run_number, log in enumerate(logs, 1):
        published_df = publish_dashboard(log, destination).read()
        snapshots.append(
            materialize_as_parquet(
                published_df.select(F.lit(run_number).alias("run_number"), "*"), "read"
            )
        )
    return DataFrame.union(*snapshots)


def tidy_ordered_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the log, including free text, as formatted CSV sorted by time, and read it back."""
    return export_tidy_log(
        read_log(spark, tables_dir), create_scratch_dir(spark, "export")
    )


def user_sample_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish dashboard rows for 10% of the users of each type, and return sample membership."""
    return export_user_sample(
        read_log(spark, tables_dir), create_scratch_dir(spark, "export")
    )
