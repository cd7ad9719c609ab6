-- Per run: epochs, last epoch, best epoch by validation loss, patience used and learning-rate changes.
WITH c AS (
-- @include resolved_history
), l AS (
    SELECT *, lag(lr) OVER (PARTITION BY run_id ORDER BY epoch) AS plr FROM c
), b AS (
    SELECT run_id, epoch AS best_epoch, val_loss AS best_val_loss, val_accuracy AS best_val_accuracy FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch) AS r FROM c WHERE val_loss IS NOT NULL
    ) WHERE r = 1
), a AS (
    SELECT run_id, count(DISTINCT epoch) AS n_epochs, max(epoch) AS last_epoch,
           count(*) FILTER (WHERE plr IS NOT NULL AND lr <> plr) AS n_lr
    FROM l GROUP BY run_id
)
SELECT a.run_id AS run_id, a.n_epochs::BIGINT AS n_epochs, a.last_epoch::INTEGER AS last_epoch,
       b.best_epoch::INTEGER AS best_epoch, b.best_val_loss AS best_val_loss, b.best_val_accuracy AS best_val_accuracy,
       (a.last_epoch - b.best_epoch)::INTEGER AS patience_used, a.n_lr::BIGINT AS n_lr_changes
FROM a LEFT JOIN b ON a.run_id = b.run_id
