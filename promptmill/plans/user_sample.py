"""Stratified user sampling for a dashboard extract small enough for a desktop BI tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.labels import user_type
from promptmill.operators.tidy import select_available, tidy
from promptmill.operators.time_order import sort_by_time
from promptmill.operators.users import prompt_counts
from promptmill.plans.dashboard import enrich
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.ordered import OrderedGroups, row_position
from promptmill.scaling.scratch import materialize, materialize_as_parquet
from promptmill.scaling.skew import salted_join
from promptmill.schema import DASHBOARD_COLUMNS
from promptmill.sources.csv_export import CsvExport, output_file_count


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64("user_id", F.lit(seed))


def draw_users(
    log: DataFrame, one_in: int = 10, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mark one in ``one_in`` users of each user type, and at least one, as ``in_sample``.

    Users are selected in order of their hashed ID, so the sample is deterministic. Within each
    user type, ``sample_weight`` sums to the total number of users of that type.
    """
    users = materialize(
        prompt_counts(log).select(
            "user_id",
            user_type(F.col("user_prompt_count"), rules).alias("user_type"),
            F.col("user_prompt_count").alias("prompt_count"),
            _sampling_hash(seed).alias("lot"),
        )
    )
    # Small enough to broadcast: one row for each of the three user types.
    quotas = users.groupBy("user_type").agg(
        F.count("*").alias("type_size"), F.ceil(F.count("*") / one_in).alias("quota")
    )
    is_sampled = F.col("place") <= F.col("quota")
    return (
        OrderedGroups.of(users, ["user_type"], ["lot", "user_id"])
        .with_columns(place=row_position())
        .rows()
        .join(F.broadcast(quotas), "user_type")
        .select(
            "user_id",
            "user_type",
            "prompt_count",
            is_sampled.alias("in_sample"),
            F.when(is_sampled, F.try_divide("type_size", "quota"))
            .otherwise(0.0)
            .alias("sample_weight"),
        )
    )


def export_user_sample(
    log: DataFrame,
    destination: str,
    one_in: int = 10,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish all dashboard rows of the sampled users with weights, and return sample membership.

    Global statistics are computed over the whole log, so the extract has the same median and A/B
    test result as the full table.
    """
    membership_df = materialize_as_parquet(draw_users(log, one_in, seed, rules), "draw")
    weights = membership_df.filter("in_sample").select("user_id", "sample_weight")
    # Sampled users have the lowest hashes, so a threshold filters out nearly all others at scan time.
    is_candidate = _sampling_hash(seed) <= F.lit(
        weights.agg(F.max(_sampling_hash(seed))).first()[0]
    )
    candidates = enrich(log, rules=rules, only_users=is_candidate)
    sampled_df = salted_join(
        candidates, weights, ["user_id"], "inner", sized_by=log.filter(is_candidate)
    )
    extract = tidy(
        select_available(sampled_df, (*DASHBOARD_COLUMNS, "sample_weight")),
        ["sample_weight"],
    )
    # Use the full log's file count, since one sampled user may account for a large share of rows.
    CsvExport(log.sparkSession, destination).publish(
        sort_by_time(extract, output_file_count(log))
    )
    return membership_df
