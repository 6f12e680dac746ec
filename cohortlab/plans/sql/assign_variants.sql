WITH lowered AS (
    SELECT DISTINCT user_id, signup_date, lower(acquisition_channel) AS acquisition_channel,
           lower(platform) AS platform, lower(region) AS region, activated_7d
    FROM app_users
),
users AS (
    SELECT * FROM lowered
    WHERE user_id IN (SELECT user_id FROM lowered GROUP BY user_id HAVING count(*) = 1)
),
audience AS (
    SELECT user_id FROM users
    WHERE activated_7d AND signup_date <= DATE '2025-10-31'
    ORDER BY md5('42:' || CAST(user_id AS VARCHAR)), user_id
    LIMIT 12000
)
SELECT user_id, 'exp_reward_push_test' AS experiment_id,
       CASE WHEN CAST('0x' || substr(md5('42:exp_reward_push_test:' || CAST(user_id AS VARCHAR)), 1, 8) AS UBIGINT)
                 / 4294967296.0 < 0.5 THEN 'control' ELSE 'treatment' END AS variant,
       TIMESTAMP '2025-11-01 00:00:00' AS assigned_at
FROM audience
