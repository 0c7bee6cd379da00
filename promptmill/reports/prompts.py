"""Reports on prompt content and how it relates to outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.numeric import flag, null_if_nan, share
from promptmill.functions.outcomes import (
    engagement_score,
    has_version,
    is_success,
    success_rate,
)
from promptmill.functions.text import (
    contains_word,
    fold_case_variants,
    fold_keyword,
    words,
)
from promptmill.operators.cleaning import add_clean_text, fill_ratings
from promptmill.operators.features import add_text_features, add_word_count
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.skew import repartition_small_input

INTENT_FLAGS = (
    "has_code_keywords",
    "is_help_request",
    "is_creative_request",
    "has_question",
)


def outcomes_by_intent(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate length, success, rating and engagement by prompt type and intent flags."""
    return (
        add_text_features(add_clean_text(fill_ratings(log_df)), rules)
        .groupBy("prompt_type", *INTENT_FLAGS)
        .agg(
            F.count("*").alias("prompts"),
            F.avg("word_count").alias("avg_words"),
            success_rate(rules).alias("success_rate"),
            F.avg("feedback_rating").alias("avg_rating"),
            F.avg(engagement_score(rules)).alias("avg_engagement"),
        )
    )


def outcomes_by_length(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate outcomes by word count decile. Prompts of equal length fall in the same decile.

    The window runs over one row per distinct word count, so the longest prompt bounds its size.
    """
    response_time = null_if_nan("response_time")
    length_totals_df = (
        add_word_count(fill_ratings(log_df))
        .groupBy("word_count")
        .agg(
            F.count("*").alias("prompts"),
            F.count_if(is_success(rules)).alias("successes"),
            F.sum("feedback_rating").alias("rating"),
            F.sum(response_time).alias("seconds"),
            F.count(response_time).alias("responses"),
        )
    )
    prompt_count = F.sum("prompts")
    cumulative_df = length_totals_df.withColumns(
        {
            "shorter": prompt_count.over(Window.orderBy("word_count"))
            - F.col("prompts"),
            "all_prompts": prompt_count.over(Window.partitionBy()),
        }
    )
    return cumulative_df.groupBy(
        F.expr("int(1 + 10 * shorter div all_prompts) AS decile")
    ).agg(
        F.min("word_count").alias("min_words"),
        F.max("word_count").alias("max_words"),
        prompt_count.alias("prompts"),
        (F.sum("successes") / prompt_count).alias("success_rate"),
        (F.sum("rating") / prompt_count).alias("avg_rating"),
        F.try_divide(F.sum("seconds"), F.sum("responses")).alias("avg_response_time"),
    )


def most_frequent_prompts(
    log_df: DataFrame, top_n: int = 100, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_n`` most frequent cleaned prompts, with success rates per version."""
    success_flag = flag(is_success(rules))
    arm_success_rates = [
        F.avg(F.when(has_version(label), success_flag)).alias(f"{arm}_success_rate")
        for arm, label in rules.arms.items()
    ]
    sort_keys = [F.desc("prompts"), "prompt_text_clean"]
    return (
        add_clean_text(fill_ratings(log_df))
        .groupBy("prompt_text_clean")
        .agg(
            F.count("*").alias("prompts"),
            F.count_distinct("user_id").alias("users"),
            F.avg("feedback_rating").alias("avg_rating"),
            F.avg(success_flag).alias("success_rate"),
            *arm_success_rates,
        )
        # Filter out empty text after the limit. If the predicate were pushed down to the scan,
        # Spark would clean every prompt twice.
        .orderBy(*sort_keys)
        .limit(top_n + 1)
        .filter("prompt_text_clean <> ''")
        .select(
            F.row_number().over(Window.orderBy(*sort_keys)).alias("prompt_rank"), "*"
        )
        .filter(F.col("prompt_rank") <= top_n)
    )


def outcomes_by_word(
    log_df: DataFrame, min_prompts: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute failure rate and average rating for each word in at least ``min_prompts`` prompts."""
    failure_rate = share(~is_success(rules))
    overall_failure_rate = log_df.agg(failure_rate).scalar()
    return (
        repartition_small_input(fill_ratings(log_df))
        .withColumn("word", F.explode(F.array_distinct(words(F.lower("prompt_text")))))
        .groupBy("word")
        .agg(
            F.count("*").alias("prompts"),
            failure_rate.alias("failure_rate"),
            F.avg("feedback_rating").alias("avg_rating"),
        )
        .filter(F.col("prompts") >= min_prompts)
        .withColumn("failure_lift", F.try_divide("failure_rate", overall_failure_rate))
        .select("word", "prompts", "failure_rate", "failure_lift", "avg_rating")
    )


def keyword_matches(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the prompts matching each intent keyword, and those matching only inside longer words.

    Keywords match as substrings, so "classic" is flagged as code and "history" as creative. A high
    ``inside_word_share`` indicates a keyword that produces false positives.
    """
    intent_keywords = [
        (intent, keyword)
        for intent, keywords in rules.intents.items()
        for keyword in dict.fromkeys(map(fold_keyword, keywords))
    ]
    text = F.col("text")
    keywords = F.lit([keyword for _, keyword in intent_keywords])
    # Null without a substring match, so the more expensive whole-word check runs only on the few
    # prompts that contain the keyword.
    whole_word_matches = [
        F.when(text.contains(word), contains_word(text, word))
        for _, word in intent_keywords
    ]
    counts_df = (
        add_clean_text(log_df)
        .select(fold_case_variants(F.col("prompt_text_clean")).alias("text"))
        .select(F.posexplode(F.array(*whole_word_matches)).alias("position", "as_word"))
        .filter(F.isnotnull("as_word"))
        .groupBy("position")
        .agg(
            F.count("*").alias("prompts"),
            F.count_if(~F.col("as_word")).alias("inside_word"),
        )
    )
    intents_df = log_df.sparkSession.tvf.posexplode(
        F.lit([intent for intent, _ in intent_keywords])
    )
    return (
        intents_df.toDF("position", "flag")
        .join(counts_df, "position", "left")
        .select(
            "flag",
            F.get(keywords, "position").alias("keyword"),
            F.zeroifnull("prompts").alias("prompts"),
            F.zeroifnull("inside_word").alias("inside_word_prompts"),
            F.try_divide("inside_word", "prompts").alias("inside_word_share"),
        )
    )
