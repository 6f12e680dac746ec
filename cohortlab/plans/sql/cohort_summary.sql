WITH lowered AS (
    SELECT DISTINCT user_id, signup_date, lower(acquisition_channel) AS acquisition_channel,
           lower(platform) AS platform, lower(region) AS region, activated_7d
    FROM app_users
),
users AS (
    SELECT * FROM lowered
    WHERE user_id IN (SELECT user_id FROM lowered GROUP BY user_id HAVING count(*) = 1)
),
events AS (
    SELECT DISTINCT event_id, user_id, event_ts, CAST(event_ts AS DATE) AS event_date,
           lower(event_name) AS event_name
    FROM app_events
),
opens AS (
    SELECT DISTINCT user_id, event_date FROM events
    WHERE event_name = 'app_open' AND user_id IS NOT NULL
),
flags AS (
    SELECT u.user_id, u.signup_date, u.acquisition_channel, u.platform, u.activated_7d,
           max(CASE WHEN o.event_date BETWEEN u.signup_date + 28 AND u.signup_date + 32 THEN 1 ELSE 0 END) AS r
    FROM users u LEFT JOIN opens o ON o.user_id = u.user_id
    WHERE u.signup_date IS NOT NULL AND u.acquisition_channel IS NOT NULL AND u.platform IS NOT NULL
    GROUP BY u.user_id, u.signup_date, u.acquisition_channel, u.platform, u.activated_7d
)
SELECT strftime(signup_date, '%Y-%m') AS signup_month, acquisition_channel, platform,
       CAST(count(*) AS BIGINT) AS users,
       avg(CAST(activated_7d AS INTEGER)) AS activation_rate,
       avg(r) AS d30_retention
FROM flags GROUP BY 1, 2, 3
