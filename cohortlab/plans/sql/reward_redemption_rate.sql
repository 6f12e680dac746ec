WITH lowered AS (
    SELECT DISTINCT user_id, signup_date, lower(acquisition_channel) AS acquisition_channel,
           lower(platform) AS platform, lower(region) AS region, activated_7d
    FROM app_users
),
users AS (
    SELECT * FROM lowered
    WHERE user_id IN (SELECT user_id FROM lowered GROUP BY user_id HAVING count(*) = 1)
),
ledger AS (
    SELECT DISTINCT reward_id, user_id, transaction_id, reward_ts, points,
           lower(reward_type) AS reward_type
    FROM reward_ledger
),
per_user AS (
    SELECT user_id, bool_or(reward_type = 'earned') AS e, bool_or(reward_type = 'redeemed') AS r
    FROM ledger GROUP BY user_id
),
g AS (
    SELECT u.acquisition_channel, u.platform, count(*) AS users,
           count(*) FILTER (WHERE coalesce(p.e, false)) AS earners,
           count(*) FILTER (WHERE coalesce(p.e, false) AND coalesce(p.r, false)) AS redeemers
    FROM users u LEFT JOIN per_user p ON p.user_id = u.user_id
    GROUP BY 1, 2
)
SELECT acquisition_channel, platform, CAST(users AS BIGINT) AS users, CAST(earners AS BIGINT) AS earners,
       CAST(redeemers AS BIGINT) AS redeemers, CASE WHEN (earners) = 0 THEN NULL ELSE ((20000 * CAST(redeemers AS HUGEINT) + CAST(earners AS HUGEINT)) // (2 * CAST(earners AS HUGEINT))) / 10000.0 END AS redemption_rate
FROM g
