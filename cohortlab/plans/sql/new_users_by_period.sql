WITH lowered AS (
    SELECT DISTINCT user_id, signup_date, lower(acquisition_channel) AS acquisition_channel,
           lower(platform) AS platform, lower(region) AS region, activated_7d
    FROM app_users
),
users AS (
    SELECT * FROM lowered
    WHERE user_id IN (SELECT user_id FROM lowered GROUP BY user_id HAVING count(*) = 1)
)
SELECT 'day' AS grain, signup_date AS period_start, CAST(count(DISTINCT user_id) AS BIGINT) AS new_users
FROM users WHERE signup_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', signup_date) AS DATE), CAST(count(DISTINCT user_id) AS BIGINT)
FROM users WHERE signup_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', signup_date) AS DATE), CAST(count(DISTINCT user_id) AS BIGINT)
FROM users WHERE signup_date IS NOT NULL GROUP BY 2
