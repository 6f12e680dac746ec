WITH users_d AS (SELECT DISTINCT * FROM app_users),
users_ok AS (
    SELECT * FROM users_d
    WHERE user_id IS NOT NULL AND signup_date IS NOT NULL AND acquisition_channel IS NOT NULL
      AND platform IS NOT NULL AND region IS NOT NULL AND activated_7d IS NOT NULL
      AND user_id IN (SELECT user_id FROM users_d GROUP BY user_id HAVING count(*) = 1)
),
txns_d AS (SELECT DISTINCT * FROM app_transactions),
txns_ok AS (
    SELECT * FROM txns_d
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_ts IS NOT NULL
      AND amount IS NOT NULL AND status IS NOT NULL AND amount >= 0
      AND transaction_id IN (SELECT transaction_id FROM txns_d GROUP BY 1 HAVING count(*) = 1)
      AND user_id IN (SELECT user_id FROM users_ok)
),
ledger_d AS (SELECT DISTINCT * FROM reward_ledger),
ledger_ok AS (
    SELECT * FROM ledger_d
    WHERE reward_id IS NOT NULL AND user_id IS NOT NULL AND reward_ts IS NOT NULL
      AND points IS NOT NULL AND reward_type IS NOT NULL AND points >= 0
      AND reward_id IN (SELECT reward_id FROM ledger_d GROUP BY 1 HAVING count(*) = 1)
      AND user_id IN (SELECT user_id FROM users_ok)
      AND (transaction_id IS NULL OR transaction_id IN (SELECT transaction_id FROM txns_ok))
),
events_d AS (SELECT DISTINCT * FROM app_events),
events_ok AS (
    SELECT * FROM events_d
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL AND event_name IS NOT NULL
      AND event_id IN (SELECT event_id FROM events_d GROUP BY 1 HAVING count(*) = 1)
      AND user_id IN (SELECT user_id FROM users_ok)
),
asg_d AS (SELECT DISTINCT * FROM experiment_assignments),
asg_ok AS (
    SELECT a.* FROM asg_d a
    JOIN (SELECT user_id, experiment_id FROM asg_d WHERE user_id IS NOT NULL AND experiment_id IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) = 1) k
      ON k.user_id = a.user_id AND k.experiment_id = a.experiment_id
    WHERE a.variant IS NOT NULL AND a.assigned_at IS NOT NULL AND a.variant IN ('control', 'treatment')
      AND a.user_id IN (SELECT user_id FROM users_ok)
),
camp_d AS (SELECT DISTINCT * FROM campaigns),
camp_ok AS (
    SELECT * FROM camp_d
    WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND acquisition_channel IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL
      AND campaign_id IN (SELECT campaign_id FROM camp_d GROUP BY 1 HAVING count(*) = 1)
),
counts AS (
    SELECT 'app_users' AS table_name, (SELECT count(*) FROM app_users) AS r, (SELECT count(*) FROM users_d) AS d, (SELECT count(*) FROM users_ok) AS l
    UNION ALL SELECT 'app_events', (SELECT count(*) FROM app_events), (SELECT count(*) FROM events_d), (SELECT count(*) FROM events_ok)
    UNION ALL SELECT 'app_transactions', (SELECT count(*) FROM app_transactions), (SELECT count(*) FROM txns_d), (SELECT count(*) FROM txns_ok)
    UNION ALL SELECT 'reward_ledger', (SELECT count(*) FROM reward_ledger), (SELECT count(*) FROM ledger_d), (SELECT count(*) FROM ledger_ok)
    UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM camp_d), (SELECT count(*) FROM camp_ok)
    UNION ALL SELECT 'experiment_assignments', (SELECT count(*) FROM experiment_assignments), (SELECT count(*) FROM asg_d), (SELECT count(*) FROM asg_ok)
)
SELECT table_name, CAST(r AS BIGINT) AS rows_read, CAST(l AS BIGINT) AS rows_loaded,
       CAST(d - l AS BIGINT) AS rows_quarantined
FROM counts
