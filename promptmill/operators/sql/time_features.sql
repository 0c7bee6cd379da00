SELECT
    prompt_id, timestamp, hour, day_of_week, day_name, month, month_name, year, date,
    time_period, is_weekend, is_business_hours
FROM featured
