WITH lowered AS (
    SELECT DISTINCT user_id, signup_date, lower(acquisition_channel) AS acquisition_channel,
           lower(platform) AS platform, lower(region) AS region, activated_7d
    FROM app_users
),
users AS (
    SELECT * FROM lowered
    WHERE user_id IN (SELECT user_id FROM lowered GROUP BY user_id HAVING count(*) = 1)
),
camp_rows AS (
    SELECT DISTINCT campaign_id, campaign_name, acquisition_channel, start_date, end_date FROM campaigns
),
camps AS (
    SELECT campaign_id, campaign_name, lower(trim(acquisition_channel)) AS acquisition_channel,
           start_date, end_date
    FROM camp_rows
    WHERE campaign_id IN (SELECT campaign_id FROM camp_rows GROUP BY campaign_id HAVING count(*) = 1)
      AND (end_date IS NULL OR end_date >= start_date)
),
g AS (
    SELECT c.campaign_id, c.campaign_name, c.acquisition_channel, c.start_date, c.end_date,
           count(u.user_id) AS signups,
           count(u.user_id) FILTER (WHERE coalesce(u.activated_7d, false)) AS activated_users
    FROM camps c LEFT JOIN users u
      ON trim(u.acquisition_channel) = c.acquisition_channel
     AND u.signup_date BETWEEN c.start_date AND coalesce(c.end_date, DATE '2026-03-30')
    GROUP BY ALL
)
SELECT campaign_id, campaign_name, acquisition_channel, start_date, end_date,
       CAST(signups AS BIGINT) AS signups, CAST(activated_users AS BIGINT) AS activated_users,
       CASE WHEN (signups) = 0 THEN NULL ELSE ((20000 * CAST(activated_users AS HUGEINT) + CAST(signups AS HUGEINT)) // (2 * CAST(signups AS HUGEINT))) / 10000.0 END AS activation_rate
FROM g
