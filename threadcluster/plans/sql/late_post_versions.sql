-- Changes in arrival order whose changed_at is behind the greatest earlier
-- changed_at minus one hour.
WITH changes AS (SELECT DISTINCT * FROM post_versions),
ordered AS (
    SELECT change_id, id, changed_at, arrived_at,
           max(changed_at) OVER (ORDER BY arrived_at, change_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS watermark
    FROM changes
)
SELECT change_id, id, changed_at, arrived_at, epoch_us(watermark) - epoch_us(changed_at) AS behind_us
FROM ordered WHERE changed_at < watermark
