"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`learntrail.plans.splitting`."""

from learntrail.plans.shared_sql import (
    ANSWERS,
    ELAPSED_BUCKET,
    LAG_BUCKET,
    MERGED_LOG_CTES,
    ORDERED,
    PARTS,
    SPLIT,
    auc,
)

USER_TIME_SPANS = f"WITH {ANSWERS}, {SPLIT} SELECT * FROM spans"

HOLDOUT_ASSIGNMENTS = f"""
WITH {ANSWERS}, {SPLIT}
SELECT row_id, user_id, virtual_time, split, is_epoch_valid,
    if(split = 'valid', row_number() OVER (PARTITION BY user_id, split ORDER BY timestamp, row_id), NULL) AS list_idx
FROM answers JOIN assigned USING (row_id)
"""

SPLIT_THRESHOLDS = f"""
WITH {ANSWERS}, {SPLIT},
places AS (
    SELECT unnest(['valid', 'epoch']) AS cut, (total - unnest([v, v - e])) * (total - 1) AS scaled, total,
        total - scaled // total AS low
    FROM sizes WHERE total > 0
),
cuts AS (
    SELECT cut, l.virtual_time + (h.virtual_time - l.virtual_time) * (scaled % total) / total AS threshold
    FROM places JOIN timed l ON l.lateness = low JOIN timed h ON h.lateness = greatest(low - 1, 1)
),
users AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (virtual_time > (SELECT threshold FROM cuts WHERE cut = 'valid')) AS valid,
        count(*) FILTER (virtual_time > (SELECT threshold FROM cuts WHERE cut = 'valid')
                     AND virtual_time < (SELECT threshold FROM cuts WHERE cut = 'epoch')) AS epoch
    FROM answers JOIN timed USING (row_id) GROUP BY user_id
)
SELECT (SELECT threshold FROM cuts WHERE cut = 'valid') AS valid_from,
    (SELECT threshold FROM cuts WHERE cut = 'epoch') AS epoch_until,
    coalesce(sum(all_rows - valid), 0)::BIGINT AS train_rows, coalesce(sum(valid), 0)::BIGINT AS valid_rows,
    coalesce(sum(epoch), 0)::BIGINT AS epoch_rows,
    count(*) FILTER (valid > 0) AS valid_users, count(*) FILTER (valid = all_rows) AS new_users
FROM users
"""

SPLIT_DRIFT = f"""
WITH {ORDERED}, {SPLIT}, {PARTS},
cells AS (
    SELECT split, unnest(['question', 'part', 'lag', 'elapsed', 'label']) AS feature,
        unnest([content_id, coalesce(part, 0), {LAG_BUCKET}, {ELAPSED_BUCKET}, label]) AS value
    FROM ordered JOIN assigned USING (row_id) LEFT JOIN parts USING (content_id)
),
counts AS (
    SELECT feature, count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'valid') AS valid
    FROM cells GROUP BY feature, value
),
shares AS (
    SELECT *, train / sum(train) OVER same - valid / nullif(sum(valid) OVER same, 0) AS difference
    FROM counts WINDOW same AS (PARTITION BY feature)
)
SELECT feature, sum(abs(difference)) / 2 AS distance, count(*) FILTER (train = 0) AS unseen_values,
    coalesce(sum(valid) FILTER (train = 0), 0)::BIGINT AS unseen_rows
FROM (SELECT unnest(['question', 'part', 'lag', 'elapsed', 'label']) AS feature) LEFT JOIN shares USING (feature)
GROUP BY ALL
"""

QUESTION_MEAN_BASELINE = f"""
WITH {ANSWERS}, {SPLIT},
train AS (SELECT * FROM answers JOIN assigned USING (row_id) WHERE split = 'train'),
means AS (SELECT content_id, avg(label) AS mean FROM train GROUP BY ALL),
scored AS (
    SELECT split, label, mean, coalesce(mean, (SELECT avg(label) FROM train)) AS probability
    FROM answers JOIN assigned USING (row_id) LEFT JOIN means USING (content_id) WHERE split = 'valid'
)
SELECT count(*) AS valid_rows, count(*) - count(mean) AS unseen_rows, avg(pow(probability - label, 2)) AS brier,
    (SELECT auc FROM ({auc("scored", "split")})) AS auc
FROM scored
"""

MERGED_ASSIGNMENTS = f"""
WITH {ANSWERS}, {SPLIT}, {MERGED_LOG_CTES},
placed AS (
    SELECT row_id, user_id,
        timestamp + coalesce(virtual_start, (SELECT coalesce(max(timestamp), 0) FROM answers)) AS virtual_time,
        (SELECT max(valid_after) FROM cut_times) AS valid_after,
        (SELECT max(epoch_before) FROM cut_times) AS epoch_before
    FROM merged LEFT JOIN spans USING (user_id) WHERE content_type_id = 0
)
SELECT row_id, user_id, virtual_time, if(virtual_time > valid_after, 'valid', 'train') AS split,
    coalesce(virtual_time > valid_after AND virtual_time < epoch_before, false) AS is_epoch_valid
FROM placed
"""
