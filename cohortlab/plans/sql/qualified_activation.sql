WITH lowered AS (
    SELECT DISTINCT user_id, signup_date, lower(acquisition_channel) AS acquisition_channel,
           lower(platform) AS platform, lower(region) AS region, activated_7d
    FROM app_users
),
users AS (
    SELECT * FROM lowered
    WHERE user_id IN (SELECT user_id FROM lowered GROUP BY user_id HAVING count(*) = 1)
),
txns AS (
    SELECT DISTINCT transaction_id, user_id, transaction_ts,
           CAST(transaction_ts AS DATE) AS transaction_date, amount, lower(status) AS status
    FROM app_transactions
),
q AS (
    SELECT DISTINCT u.user_id FROM users u
    JOIN txns t ON t.user_id = u.user_id AND t.status = 'completed'
               AND t.transaction_date BETWEEN u.signup_date AND u.signup_date + 7
),
g AS (
    SELECT CAST(date_trunc('month', u.signup_date) AS DATE) AS signup_month, u.acquisition_channel, u.platform,
           CAST(count(*) AS BIGINT) AS new_users, CAST(count(q.user_id) AS BIGINT) AS activated_users
    FROM users u LEFT JOIN q ON q.user_id = u.user_id
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN (new_users) = 0 THEN NULL ELSE ((20000 * CAST(activated_users AS HUGEINT) + CAST(new_users AS HUGEINT)) // (2 * CAST(new_users AS HUGEINT))) / 10000.0 END AS activation_rate FROM g
