WITH lowered AS (
    SELECT DISTINCT user_id, signup_date, lower(acquisition_channel) AS acquisition_channel,
           lower(platform) AS platform, lower(region) AS region, activated_7d
    FROM app_users
),
users AS (
    SELECT * FROM lowered
    WHERE user_id IN (SELECT user_id FROM lowered GROUP BY user_id HAVING count(*) = 1)
)
SELECT user_id, signup_date, acquisition_channel, platform, region, activated_7d FROM users
