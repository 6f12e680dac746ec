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
    SELECT u.user_id, CAST(date_trunc('month', u.signup_date) AS DATE) AS m,
           u.acquisition_channel, u.platform,
           max(CASE WHEN o.event_date = u.signup_date + 1 THEN 1 ELSE 0 END) AS f1,
           max(CASE WHEN o.event_date = u.signup_date + 7 THEN 1 ELSE 0 END) AS f7,
           max(CASE WHEN o.event_date = u.signup_date + 14 THEN 1 ELSE 0 END) AS f14,
           max(CASE WHEN o.event_date = u.signup_date + 30 THEN 1 ELSE 0 END) AS f30
    FROM users u LEFT JOIN opens o ON o.user_id = u.user_id
    GROUP BY u.user_id, u.signup_date, u.acquisition_channel, u.platform
),
g AS (
    SELECT m, acquisition_channel, platform, count(*) AS n,
           sum(f1) AS s1, sum(f7) AS s7, sum(f14) AS s14, sum(f30) AS s30,
           (m IS NULL OR acquisition_channel IS NULL OR platform IS NULL) AS has_null
    FROM flags GROUP BY 1, 2, 3
)
SELECT m AS signup_cohort, acquisition_channel, platform, CAST(n AS BIGINT) AS cohort_users,
       CASE WHEN has_null THEN 0.0 ELSE CASE WHEN (n) = 0 THEN NULL ELSE ((20000 * CAST(s1 AS HUGEINT) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) / 10000.0 END END AS d1_retention,
       CASE WHEN has_null THEN 0.0 ELSE CASE WHEN (n) = 0 THEN NULL ELSE ((20000 * CAST(s7 AS HUGEINT) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) / 10000.0 END END AS d7_retention,
       CASE WHEN has_null THEN 0.0 ELSE CASE WHEN (n) = 0 THEN NULL ELSE ((20000 * CAST(s14 AS HUGEINT) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) / 10000.0 END END AS d14_retention,
       CASE WHEN has_null THEN 0.0 ELSE CASE WHEN (n) = 0 THEN NULL ELSE ((20000 * CAST(s30 AS HUGEINT) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) / 10000.0 END END AS d30_retention
FROM g
ORDER BY signup_cohort NULLS LAST, acquisition_channel NULLS LAST, platform NULLS LAST
