-- log: latest_deliveries
SELECT
    v1_prompts, v2_prompts, ab_test_result,
    v1_avg_rating, v2_avg_rating, rating_improvement_pct,
    v1_success_rate, v2_success_rate, success_improvement_pct
FROM verdict
