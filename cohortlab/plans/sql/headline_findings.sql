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
txns AS (
    SELECT DISTINCT transaction_id, user_id, transaction_ts,
           CAST(transaction_ts AS DATE) AS transaction_date, amount, lower(status) AS status
    FROM app_transactions
),
flags AS (
    SELECT u.user_id, u.activated_7d,
           coalesce(u.signup_date >= DATE '2025-07-01' AND u.acquisition_channel = 'paid_social'
                    AND u.platform = 'android', false) AS focus,
           coalesce(u.signup_date >= DATE '2025-07-01', false) AS recent,
           max(CASE WHEN o.event_date BETWEEN u.signup_date + 28 AND u.signup_date + 32 THEN 1 ELSE 0 END) AS r
    FROM users u LEFT JOIN opens o ON o.user_id = u.user_id
    GROUP BY u.user_id, u.signup_date, u.acquisition_channel, u.platform, u.activated_7d
),
ua AS (
    SELECT CAST(count(*) AS BIGINT) AS users,
           avg(CAST(activated_7d AS INTEGER)) AS overall_activation,
           avg(CASE WHEN focus THEN CAST(activated_7d AS INTEGER) END) AS problem_activation,
           avg(CASE WHEN recent AND NOT focus THEN CAST(activated_7d AS INTEGER) END) AS h2_other_activation,
           avg(CASE WHEN focus THEN r END) AS problem_d30,
           avg(CASE WHEN recent AND NOT focus THEN r END) AS h2_other_d30
    FROM flags
),
ta AS (
    SELECT CAST(count(*) AS BIGINT) AS transactions,
           CAST(sum(amount) FILTER (WHERE status = 'completed') AS DECIMAL(38, 2)) AS gtv
    FROM txns
)
SELECT * FROM ua CROSS JOIN ta
