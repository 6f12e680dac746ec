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
mature_flags AS (
    SELECT u.user_id, CAST(date_trunc('month', u.signup_date) AS DATE) AS signup_month,
           u.acquisition_channel, u.platform, u.activated_7d,
           max(CASE WHEN o.event_date BETWEEN u.signup_date + 28 AND u.signup_date + 32 THEN 1 ELSE 0 END) AS r
    FROM users u LEFT JOIN opens o ON o.user_id = u.user_id
    WHERE u.signup_date <= DATE '2025-11-29'
    GROUP BY u.user_id, u.signup_date, u.acquisition_channel, u.platform, u.activated_7d
),
seg AS (
    SELECT signup_month, acquisition_channel, platform, activated_7d,
           CAST(count(*) AS BIGINT) AS users, CAST(sum(r) AS BIGINT) AS retained_users,
           sum(r) / count(*) AS d30_retention
    FROM mature_flags GROUP BY 1, 2, 3, 4
),
lv AS (
    SELECT 'channel' AS level, signup_month, acquisition_channel, CAST(NULL AS VARCHAR) AS platform,
           CAST(NULL AS BOOLEAN) AS activated_7d, sum(users) AS users, sum(retained_users) AS retained_users
    FROM seg GROUP BY signup_month, acquisition_channel
    UNION ALL
    SELECT 'channel_platform', signup_month, acquisition_channel, platform, CAST(NULL AS BOOLEAN),
           sum(users), sum(retained_users)
    FROM seg GROUP BY signup_month, acquisition_channel, platform
    UNION ALL
    SELECT 'channel_platform_activation', signup_month, acquisition_channel, platform, activated_7d,
           sum(users), sum(retained_users)
    FROM seg GROUP BY signup_month, acquisition_channel, platform, activated_7d
),
d AS (SELECT *, retained_users / users AS d30 FROM lv)
SELECT d.level, d.signup_month, d.acquisition_channel, d.platform, d.activated_7d,
       CAST(d.users AS BIGINT) AS users, CAST(d.retained_users AS BIGINT) AS retained_users,
       d.d30 AS d30_retention, p.d30 AS previous_d30, d.d30 - p.d30 AS change
FROM d LEFT JOIN d p
  ON p.level = d.level AND p.signup_month = CAST(d.signup_month - INTERVAL 1 MONTH AS DATE)
 AND p.acquisition_channel IS NOT DISTINCT FROM d.acquisition_channel
 AND p.platform IS NOT DISTINCT FROM d.platform
 AND p.activated_7d IS NOT DISTINCT FROM d.activated_7d
