-- Training history with restarts resolved: the latest logged row per (run_id, epoch).
SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS r FROM epoch_history
) WHERE r = 1
