WITH asg_rows AS (
    SELECT DISTINCT user_id, experiment_id, variant, assigned_at FROM experiment_assignments
),
asg AS (
    SELECT r.* FROM asg_rows r
    JOIN (SELECT user_id, experiment_id FROM asg_rows GROUP BY 1, 2 HAVING count(*) = 1) k
      ON k.user_id = r.user_id AND k.experiment_id = r.experiment_id
)
SELECT user_id, experiment_id, variant, assigned_at FROM asg
