"""DuckDB reference queries for the jobs in :mod:`learntrail.plans.sequences`."""

from learntrail.plans.shared_sql import (
    ANSWERS,
    DISTANCE_BUCKET,
    LOOKBACK,
    ORDERED,
    PARTS,
    SPLIT,
    window_slots_cte,
)

_LIST_AGGREGATES = """list(content_id + 2 ORDER BY idx) AS ids, list(coalesce(part + 1, 0) ORDER BY idx) AS categories,
        list(timestamp ORDER BY idx) AS times, list(seconds ORDER BY idx) AS elapsed,
        list(label ORDER BY idx) AS labels, list(1) AS ones"""
_RESPONSES = "[1] || list_transform(labels[:-2], lambda result: result + 2)"


def _example_columns_sql(timestamp_pad: int) -> str:
    return f"""list_resize(ids, 100, 0) AS input_ids, list_resize(categories, 100, 0) AS category_ids,
    list_resize(times, 100, {timestamp_pad}) AS timestamp, list_resize(elapsed, 100, 0) AS elapsed_time,
    list_resize({_RESPONSES}, 100, 0) AS response_ids, list_resize(ones, 100, 0) AS attention_mask,
    list_resize(ones, 100, 0) AS decoder_attention_mask"""


TRAINING_EXAMPLES = f"""
WITH {ORDERED}, {SPLIT}, {PARTS},
train AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY user_id) AS n)
    FROM ordered JOIN assigned USING (row_id) WHERE split = 'train'
),
{window_slots_cte(source="train")},
lists AS (SELECT user_id, window_start, {_LIST_AGGREGATES} FROM slots LEFT JOIN parts USING (content_id) GROUP BY ALL)
SELECT user_id, window_start, {_example_columns_sql(0)}, list_resize(labels, 100, 0) AS target FROM lists
"""

PREDICTION_EXAMPLES = f"""
WITH {ORDERED}, {SPLIT}, {PARTS}, {LOOKBACK},
taken AS (
    SELECT * FROM lookback LEFT JOIN parts USING (content_id)
    WHERE target IN (SELECT row_id FROM assigned WHERE split = 'valid')
),
kept AS (SELECT target, user_id, {_LIST_AGGREGATES} FROM taken WHERE timestamp < target_time OR row_id = target GROUP BY ALL),
all_times AS (SELECT target, list(seconds ORDER BY idx) AS all_elapsed FROM taken GROUP BY ALL),
lists AS (SELECT * REPLACE (all_elapsed[:len(ids)] AS elapsed) FROM kept JOIN all_times USING (target))
SELECT target AS row_id, user_id, {_example_columns_sql(-1)}, labels[-1] AS label FROM lists
"""

USER_SEQUENCES = f"""
WITH {ORDERED}, {PARTS},
lists AS (
    SELECT user_id, (idx // 1000)::INT AS block_no, {_LIST_AGGREGATES}
    FROM ordered LEFT JOIN parts USING (content_id) GROUP BY ALL
)
SELECT user_id, block_no, ids AS input_ids, categories AS category_ids, times AS timestamp, elapsed AS elapsed_time,
    labels AS answered_correctly
FROM lists
"""

OVERLAPPING_WINDOWS = f"""
WITH {ORDERED}, {window_slots_cte(stride=50)},
lists AS (
    SELECT user_id, window_start, list(row_id ORDER BY pos) AS row_ids, list(label ORDER BY pos) AS labels,
        (count(*) FILTER (is_new))::INT AS new_answers
    FROM (SELECT *, window_start = min(window_start) OVER (PARTITION BY row_id) AS is_new FROM slots) GROUP BY ALL
)
SELECT user_id, window_start, row_ids, labels AS target, {_RESPONSES} AS response_ids, new_answers FROM lists
"""

WINDOW_COVERAGE = f"""
WITH {ANSWERS},
settings(window_size, stride) AS (VALUES (50, 50), (100, 25), (100, 100), (100, 200), (200, 200)),
users AS (
    SELECT user_id, n, unnest((SELECT list(settings) FROM settings), recursive := true)
    FROM (SELECT user_id, count(*) AS n FROM answers GROUP BY ALL)
),
starts AS (SELECT DISTINCT *, least(unnest(range(0, n, stride)), greatest(n - window_size, 0)) AS s FROM users),
cells AS (SELECT *, unnest(range(s, least(s + window_size, n))) AS idx FROM starts)
SELECT window_size, stride, count(*) FILTER (idx = s) AS windows, count(idx) AS real_slots,
    windows * window_size - real_slots AS padded_slots,
    count(DISTINCT (user_id, idx)) FILTER (idx IS NOT NULL) AS covered,
    (SELECT count(*) FROM answers) - covered AS uncovered
FROM settings LEFT JOIN cells USING (window_size, stride) GROUP BY window_size, stride
"""

DUAL_ENCODER_LAYOUT = f"""
WITH {ORDERED}, {PARTS}, {window_slots_cte()},
lists AS (SELECT user_id, window_start, {_LIST_AGGREGATES} FROM slots LEFT JOIN parts USING (content_id) GROUP BY ALL),
streams AS (
    SELECT user_id, window_start,
        list_resize([1] || ids, 101, 0) AS content_ids, list_resize([1] || categories, 101, 0) AS content_categories,
        list_resize([-1] || times, 101, 0) AS content_times, list_resize([1] || ones, 101, 0) AS content_mask,
        content_ids[:100] AS knowledge_ids, content_times[:100] AS knowledge_times, content_ids[2:] AS query_ids,
        list_resize({_RESPONSES}, 100, 0) AS response_ids
    FROM lists
)
SELECT *, list_transform(knowledge_times, lambda t, i: least(greatest(
    coalesce(t - list_filter(knowledge_times[:i], lambda other: other <> t)[-1], 0) / 60000, 0), 1440)) AS knowledge_lag
FROM streams
"""

_QUERY_SLOTS = f"""{ORDERED}, {window_slots_cte()},
queries AS (
    SELECT user_id, window_start, pos AS q_pos, row_id,
        list(timestamp) OVER (PARTITION BY user_id, window_start ORDER BY pos) AS t, ([-1] || t)[:-2] AS b
    FROM slots
)"""


def _scales_sql(query_times: str, key_times: str) -> str:
    return f"list_transform({key_times}, lambda y: sqrt(32) + 2.5 - 2.5 / (greatest({query_times}[-1] - y, 0) / 60000 + 1))"


HISTORY_PAIR_SCALES = f"""
WITH {_QUERY_SLOTS}
SELECT user_id, window_start, q_pos, {_scales_sql("t", "t")} AS encoder_scales, {_scales_sql("b", "b")} AS decoder_scales,
    {_scales_sql("b", "t")} AS cross_scales
FROM queries
"""

LEAK_FREE_KEYS = f"""
WITH {_QUERY_SLOTS},
visible AS (
    SELECT user_id, window_start, q_pos, row_id,
        list_filter(range(q_pos + 1), lambda k: t[k + 1] <> t[-1] OR k = q_pos)::INT[] AS self_keys,
        list_filter(range(q_pos + 1), lambda k: b[k + 1] <> t[-1])::INT[] AS cross_keys
    FROM queries
)
SELECT *, (q_pos + 1 - len(self_keys))::INT AS hidden FROM visible
"""

LEAK_FREE_SCALES = f"""
WITH {_QUERY_SLOTS}
SELECT user_id, window_start, q_pos,
    {_scales_sql("t", "list_filter(t, lambda x, i: x <> t[-1] OR i = len(t))")} AS self_scales,
    {_scales_sql("t", "list_filter(b, lambda x: x <> t[-1])")} AS cross_scales
FROM queries
"""

_SLOTS_WITH_TIME_STEP = f"""{ORDERED}, {window_slots_cte()},
stepped AS (SELECT *, dense_rank() OVER (PARTITION BY user_id, window_start ORDER BY timestamp) AS step FROM slots)"""

HISTORY_PAIR_BUCKETS = f"""
WITH {_SLOTS_WITH_TIME_STEP},
queries AS (SELECT *, list(step) OVER (PARTITION BY user_id, window_start ORDER BY pos) AS steps FROM stepped)
SELECT user_id, window_start, pos AS q_pos,
    list_transform(list_transform(steps, lambda k: step - k), lambda d: {DISTANCE_BUCKET}) AS distance_buckets
FROM queries
"""

DISTANCE_PROFILE = f"""
WITH {_SLOTS_WITH_TIME_STEP},
compared AS (
    SELECT q.step - k.step AS d, q.label = k.label AS same, q.timestamp - k.timestamp AS gap
    FROM stepped q JOIN stepped k USING (user_id, window_start) WHERE k.pos <= q.pos
)
SELECT {DISTANCE_BUCKET} AS bucket, count(*) AS pairs, count(*) FILTER (same) AS same_result,
    avg(gap) / 60000 AS mean_gap_minutes
FROM compared GROUP BY ALL
"""

SIMULTANEOUS_LEAKS = f"""
WITH {ORDERED}, {PARTS}, {window_slots_cte()},
compared AS (
    SELECT a.content_id, a.timestamp = b.timestamp AS together, (a.label = b.label)::INT AS agrees
    FROM slots a JOIN slots b ON a.user_id = b.user_id AND a.window_start = b.window_start AND a.pos = b.pos + 1
)
SELECT coalesce(part, 0) AS part, count(*) AS slots, count(*) FILTER (together) AS exposed,
    avg(agrees) FILTER (together) AS exposed_agreement, avg(agrees) FILTER (NOT together) AS other_agreement
FROM compared LEFT JOIN parts USING (content_id) GROUP BY ALL
"""
