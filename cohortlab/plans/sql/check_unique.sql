SELECT 'app_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM app_users d WHERE d.user_id = g.user_id)) AS BIGINT) AS distinct_rows
    FROM app_users g WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'app_events' AS table_name, CAST(event_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM app_events d WHERE d.event_id = g.event_id)) AS BIGINT) AS distinct_rows
    FROM app_events g WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'app_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM app_transactions d WHERE d.transaction_id = g.transaction_id)) AS BIGINT) AS distinct_rows
    FROM app_transactions g WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'reward_ledger' AS table_name, CAST(reward_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM reward_ledger d WHERE d.reward_id = g.reward_id)) AS BIGINT) AS distinct_rows
    FROM reward_ledger g WHERE reward_id IS NOT NULL GROUP BY reward_id HAVING count(*) > 1
UNION ALL
SELECT 'campaigns' AS table_name, CAST(campaign_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM campaigns d WHERE d.campaign_id = g.campaign_id)) AS BIGINT) AS distinct_rows
    FROM campaigns g WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1
UNION ALL
SELECT 'experiment_assignments' AS table_name, CAST(user_id AS VARCHAR) || '|' || CAST(experiment_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM experiment_assignments d WHERE d.user_id = g.user_id AND d.experiment_id = g.experiment_id)) AS BIGINT) AS distinct_rows
    FROM experiment_assignments g WHERE user_id IS NOT NULL AND experiment_id IS NOT NULL GROUP BY user_id, experiment_id HAVING count(*) > 1
