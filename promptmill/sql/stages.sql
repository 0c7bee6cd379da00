-- The stages of the dashboard job over the relation `log`, stated in the most direct way.
logged AS (
    SELECT * REPLACE (
        if(isnan(feedback_rating), NULL, feedback_rating) AS feedback_rating,
        if(isnan(response_time), NULL, response_time) AS response_time,
        if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score
    )
    FROM log
),
white_space AS (
    SELECT string_agg(chr(code::INTEGER), '') AS characters
    FROM range(1, 12289) AS codes(code)
    WHERE regexp_matches(chr(code::INTEGER), '[\x09-\x0D\x1C-\x1F\x85\p{Z}]')
),
cleaned AS (
    SELECT
        * REPLACE (
            coalesce(prompt_text, '') AS prompt_text,
            coalesce(error_description, 'No Error') AS error_description,
            coalesce(feedback_rating, median(feedback_rating) OVER ()) AS feedback_rating
        ),
        -- DuckDB's lower() maps letter by letter, so dotted I and final sigma are mapped first.
        trim(regexp_replace(
            lower(regexp_replace(
                replace(coalesce(prompt_text, ''), 'İ', 'i' || chr(775)),
                '(\pL)Σ($|\PL)', '\1ς\2', 'g'
            )),
            '[\x09-\x0D\x1C-\x1F\x85\p{Z}]+', ' ', 'g'
        ), ' ') AS prompt_text_clean,
        feedback_rating AS given_rating
    FROM logged
),
featured AS (
    SELECT
        *,
        hour(timestamp)::INTEGER AS hour,
        (isodow(timestamp) - 1)::INTEGER AS day_of_week,
        dayname(timestamp) AS day_name,
        month(timestamp)::INTEGER AS month,
        monthname(timestamp) AS month_name,
        year(timestamp)::INTEGER AS year,
        timestamp::DATE AS date,
        CASE
            WHEN hour < 6 THEN 'Night' WHEN hour < 12 THEN 'Morning'
            WHEN hour < 18 THEN 'Afternoon' WHEN hour < 22 THEN 'Evening' ELSE 'Late Night'
        END AS time_period,
        coalesce(day_of_week >= 5, false) AS is_weekend,
        coalesce(hour BETWEEN 9 AND 17, false) AS is_business_hours,
        len(regexp_extract_all(prompt_text_clean, '[^ ]+'))::INTEGER AS word_count,
        length(prompt_text_clean)::INTEGER AS char_count,
        contains(prompt_text_clean, '?') AS has_question,
        len(regexp_extract_all(prompt_text_clean, '\?'))::INTEGER AS question_count,
        translate(prompt_text_clean, 'ſı', 'si') AS searchable,
        regexp_matches(searchable, 'function|class|import|return|python|javascript|sql|code')
            AS has_code_keywords,
        regexp_matches(searchable, 'help|explain|how to|what is|guide|tutorial') AS is_help_request,
        regexp_matches(searchable, 'write|create|generate|make|design|story')
            AS is_creative_request,
        if(completion_status = 'Success', 1, 0) AS is_successful,
        1 - is_successful AS has_error,
        if(feedback_rating >= 4, 1, 0) AS is_high_rating,
        if(feedback_rating <= 2, 1, 0) AS is_low_rating,
        if(response_time <= 3, 1, 0) AS is_fast_response,
        if(response_time > 10, 1, 0) AS is_slow_response,
        is_premium_user::INTEGER AS is_premium,
        if(prompt_version = 'v1', 1, 0) AS is_version_v1,
        if(prompt_version = 'v2', 1, 0) AS is_version_v2,
        CASE
            WHEN sentiment_score > 0.1::DOUBLE THEN 'Positive'
            WHEN sentiment_score < -0.1::DOUBLE THEN 'Negative' ELSE 'Neutral'
        END AS sentiment_category,
        if(sentiment_category = 'Positive', 1, 0) AS is_positive_sentiment,
        round_even((
            feedback_rating * 0.4::DOUBLE
            + is_successful * 2 * 0.3::DOUBLE
            + least(word_count / 20, 2) * 0.3::DOUBLE
        ) * 100, 0) AS engagement_hundredths,
        engagement_hundredths / 100 AS engagement_score
    FROM cleaned
),
spaced AS (
    SELECT
        *,
        if(user_id IS NULL, NULL, row_number() OVER timeline) AS user_position,
        if(user_id IS NULL, NULL, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER timeline))
            / 1e6 / 60 AS time_diff_minutes,
        coalesce(time_diff_minutes > 30, true) AS is_new_session
    FROM featured
    WINDOW timeline AS (
        PARTITION BY user_id
        ORDER BY
            timestamp, prompt_id, is_successful, feedback_rating,
            md5(prompt_text), md5(error_description),
            completion_status NULLS FIRST, response_time NULLS FIRST, is_premium_user,
            prompt_version NULLS FIRST, sentiment_score NULLS FIRST, user_segment NULLS FIRST,
            prompt_type NULLS FIRST, device_type NULLS FIRST, location NULLS FIRST
    )
),
placed AS (
    SELECT
        *,
        if(
            user_id IS NULL,
            NULL,
            count_if(is_new_session) OVER (PARTITION BY user_id ORDER BY user_position)
        )::BIGINT AS session_number,
        user_id || '_session_' || session_number AS session_id
    FROM spaced
),
sessions AS (
    SELECT
        session_id,
        user_id,
        count(prompt_id) AS prompts_in_session,
        min(timestamp) AS session_start,
        max(timestamp) AS session_end,
        coalesce((epoch_us(session_end) - epoch_us(session_start)) / 1e6 / 60, 0)
            AS session_duration_minutes,
        avg(feedback_rating) AS avg_session_rating,
        avg(is_successful::DOUBLE) AS session_success_rate,
        CASE
            WHEN prompts_in_session = 1 THEN 'Single Query'
            WHEN prompts_in_session <= 3 THEN 'Short Session'
            WHEN prompts_in_session <= 6 THEN 'Medium Session' ELSE 'Long Session'
        END AS session_type
    FROM placed
    WHERE user_id IS NOT NULL
    GROUP BY session_id, user_id
),
in_context AS (
    SELECT
        placed.*,
        coalesce(prompts_in_session, 1) AS prompts_in_session,
        coalesce(session_duration_minutes, 0) AS session_duration_minutes,
        coalesce(session_type, 'Single Query') AS session_type,
        coalesce(avg_session_rating, feedback_rating) AS avg_session_rating,
        count(prompt_id) OVER (PARTITION BY placed.user_id) AS user_prompts,
        CASE
            WHEN placed.user_id IS NULL THEN NULL WHEN user_prompts >= 10 THEN 'Power User'
            WHEN user_prompts >= 3 THEN 'Regular User' ELSE 'Casual User'
        END AS user_type,
        if(user_type = 'Power User', 1, 0) AS is_power_user,
        if(user_type = 'Regular User', 1, 0) AS is_regular_user
    FROM placed LEFT JOIN sessions USING (session_id)
),
users AS (
    SELECT
        user_id,
        count(prompt_id) AS prompt_count,
        round_even(avg(is_successful::DOUBLE) * 1000, 0) / 1000 AS success_rate,
        round_even(avg(feedback_rating) * 1000, 0) / 1000 AS avg_rating,
        round_even(sum(engagement_hundredths) * 10 / count(*), 0) / 1000 AS avg_engagement,
        round_even(avg(prompts_in_session::DOUBLE) * 1000, 0) / 1000 AS avg_prompts_in_session,
        any_value(user_segment ORDER BY timestamp, prompt_id, user_segment) AS user_segment,
        any_value(is_premium_user ORDER BY timestamp, prompt_id, is_premium_user)
            AS is_premium_user,
        any_value(user_type) AS user_type
    FROM in_context
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
verdict AS (
    SELECT
        count(*) FILTER (prompt_version = 'v1') AS v1_prompts,
        count(*) FILTER (prompt_version = 'v2') AS v2_prompts,
        round_even(avg(feedback_rating) FILTER (prompt_version = 'v1') * 1000, 0) / 1000
            AS v1_avg_rating,
        round_even(avg(feedback_rating) FILTER (prompt_version = 'v2') * 1000, 0) / 1000
            AS v2_avg_rating,
        round_even(avg(is_successful::DOUBLE) FILTER (prompt_version = 'v1') * 1000, 0) / 1000
            AS v1_success_rate,
        round_even(avg(is_successful::DOUBLE) FILTER (prompt_version = 'v2') * 1000, 0) / 1000
            AS v2_success_rate,
        nullif((v2_avg_rating - v1_avg_rating) / v1_avg_rating * 100, 'NaN')
            AS rating_improvement_pct,
        nullif((v2_success_rate - v1_success_rate) / v1_success_rate * 100, 'NaN')
            AS success_improvement_pct,
        CASE sign(rating_improvement_pct) + sign(success_improvement_pct)
            WHEN 2 THEN 'V2 Wins' WHEN -2 THEN 'V1 Wins' ELSE 'Mixed Results'
        END AS ab_test_result
    FROM featured
),
dashboard AS (
    SELECT
        prompt_id, user_id, session_id, timestamp, date,
        prompt_type, user_segment, prompt_version, device_type, location,
        is_premium_user, user_type,
        feedback_rating, response_time, completion_status,
        is_successful, has_error, is_high_rating, is_fast_response,
        hour, day_of_week, day_name, month, month_name, time_period, is_weekend, is_business_hours,
        word_count, char_count, has_question, question_count,
        has_code_keywords, is_help_request, is_creative_request,
        sentiment_score, sentiment_category, is_positive_sentiment,
        engagement_score, is_premium, is_power_user,
        prompts_in_session, session_duration_minutes, session_type, avg_session_rating,
        is_version_v1, is_version_v2, ab_test_result,
        v1_avg_rating, v2_avg_rating, rating_improvement_pct,
        v1_success_rate, v2_success_rate, success_improvement_pct
    FROM (
        -- Where a name occurs twice, the tidied column comes first and keeps it.
        SELECT
            coalesce(nullif(trim(COLUMNS([
                'user_id', 'session_id', 'prompt_type', 'user_segment', 'prompt_version',
                'device_type', 'location', 'user_type', 'completion_status',
                'day_name', 'month_name'
            ]), characters), 'nan'), ''),
            round_even(COLUMNS([
                'feedback_rating', 'response_time', 'sentiment_score', 'session_duration_minutes',
                'avg_session_rating', 'rating_improvement_pct', 'success_improvement_pct'
            ]) * 1000, 0) / 1000,
            *
        FROM (
            SELECT *, comparison.*, (FROM white_space) AS characters
            FROM (SELECT *, (SELECT verdict FROM verdict) AS comparison FROM in_context)
        )
    )
)
