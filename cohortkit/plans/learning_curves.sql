-- Mean metrics per epoch over runs, epochs after the tenth, restarts resolved.
WITH c AS (
-- @include resolved_history
)
SELECT epoch, count(*)::BIGINT AS n_runs, avg(loss) AS mean_loss, avg(accuracy) AS mean_accuracy,
       avg(val_loss) AS mean_val_loss, avg(val_accuracy) AS mean_val_accuracy
FROM c WHERE epoch > 10 GROUP BY epoch
