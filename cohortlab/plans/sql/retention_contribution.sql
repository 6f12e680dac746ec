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
tot AS (SELECT signup_month, sum(users) AS u, sum(retained_users) AS r FROM seg GROUP BY 1),
keys AS (
    SELECT signup_month, acquisition_channel, platform, activated_7d FROM seg
    UNION
    SELECT CAST(signup_month + INTERVAL 1 MONTH AS DATE), acquisition_channel, platform, activated_7d FROM seg
),
pairs AS (
    SELECT k.signup_month, k.acquisition_channel, k.platform, k.activated_7d,
           coalesce(c.retained_users, 0) / tc.u - coalesce(p.retained_users, 0) / tp.u AS contribution,
           tc.r / tc.u - tp.r / tp.u AS total_change
    FROM keys k
    JOIN tot tc ON tc.signup_month = k.signup_month
    JOIN tot tp ON tp.signup_month = CAST(k.signup_month - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN seg c ON c.signup_month = k.signup_month
         AND c.acquisition_channel IS NOT DISTINCT FROM k.acquisition_channel
         AND c.platform IS NOT DISTINCT FROM k.platform
         AND c.activated_7d IS NOT DISTINCT FROM k.activated_7d
    LEFT JOIN seg p ON p.signup_month = CAST(k.signup_month - INTERVAL 1 MONTH AS DATE)
         AND p.acquisition_channel IS NOT DISTINCT FROM k.acquisition_channel
         AND p.platform IS NOT DISTINCT FROM k.platform
         AND p.activated_7d IS NOT DISTINCT FROM k.activated_7d
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY signup_month ORDER BY contribution,
                   acquisition_channel NULLS LAST, platform NULLS LAST, activated_7d NULLS LAST) AS INTEGER) AS rank
    FROM pairs
)
SELECT signup_month, rank, acquisition_channel, platform, activated_7d, contribution, total_change
FROM ranked WHERE rank <= 5
