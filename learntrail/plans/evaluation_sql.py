"""DuckDB reference queries for the jobs in :mod:`learntrail.plans.evaluation` that have exact results."""

from learntrail.plans.scoring_sql import LAST_STEP_PROBABILITIES
from learntrail.plans.shared_sql import ANSWERS, LOG_LOSS, PARTS, auc

_SCORED = f"""{ANSWERS},
scored AS (
    SELECT * FROM (SELECT DISTINCT * FROM served_scores WHERE probability IS NOT NULL) JOIN answers USING (row_id)
)"""

MASKED_LOG_LOSS = """
WITH cells AS (
    SELECT row_id, model_name, epoch_no, unnest(logits)::DOUBLE AS x, unnest(targets) AS y, unnest(loss_mask) AS mask
    FROM (SELECT DISTINCT * FROM logit_dumps)
),
costs AS (SELECT *, if(mask = 1, greatest(x, 0) - x * y + ln(1 + exp(-abs(x))), 0) AS cost FROM cells)
SELECT model_name, epoch_no, count(DISTINCT row_id) AS examples, sum(mask)::BIGINT AS real_slots,
    sum(cost) / count(*) AS loss, sum(cost) / sum(mask) AS loss_per_answer
FROM costs GROUP BY ALL
"""

EPOCH_AUC = f"""
WITH {ANSWERS},
scored AS (SELECT * FROM ({LAST_STEP_PROBABILITIES}) JOIN answers USING (row_id))
{auc("scored", "model_name, epoch_no", "logit")}
"""

MODEL_AUC = f"""
WITH {_SCORED}
SELECT * FROM ({auc("scored", "model_name")})
JOIN (SELECT model_name, avg({LOG_LOSS}) AS log_loss FROM scored GROUP BY ALL) USING (model_name)
"""

SEGMENT_AUC = f"""
WITH {_SCORED}, {PARTS},
counted AS (SELECT row_id, rank() OVER (PARTITION BY user_id ORDER BY timestamp) - 1 AS earlier FROM answers),
segmented AS (
    SELECT model_name, probability, label, unnest(['part', 'history', 'user']) AS dimension,
        unnest([coalesce(part, 0), list_max(list_filter([0, 1, 10, 100, 1000], lambda step: step <= earlier)), user_id])
            AS segment
    FROM scored JOIN counted USING (row_id) LEFT JOIN parts USING (content_id)
)
{auc("segmented", "model_name, dimension, segment")}
"""


def _placement_sql(score: str) -> str:
    def mid_rank(keys: str) -> str:
        return f"rank() OVER (PARTITION BY {keys} ORDER BY {score}) + count(*) OVER (PARTITION BY {keys}, {score}) / 2"

    pair_keys = "model_a, model_b"
    class_keys = "model_a, model_b, label"
    other_class_count = f"nullif(count(*) OVER (PARTITION BY {pair_keys}) - count(*) OVER (PARTITION BY {class_keys}), 0)"
    return f"abs(1 - label - (({mid_rank(pair_keys)}) - ({mid_rank(class_keys)})) / {other_class_count})"


MODEL_COMPARISON = f"""
WITH {_SCORED},
common AS (
    SELECT x.model_name AS model_a, y.model_name AS model_b, x.label, x.probability AS a, y.probability AS b
    FROM scored x JOIN scored y USING (row_id) WHERE x.model_name < y.model_name
),
placed AS (SELECT *, {_placement_sql("a")} AS place_a, {_placement_sql("b")} AS place_b FROM common)
SELECT model_a, model_b, count(*) AS answers,
    avg(place_a) FILTER (label = 1) AS auc_a, avg(place_b) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(place_a - place_b) FILTER (label = 1) / sum(label)
       + var_samp(place_a - place_b) FILTER (label = 0) / sum(1 - label)) AS std_error
FROM placed GROUP BY ALL
"""

CALIBRATION_TABLE = f"""
WITH {_SCORED},
bands AS (
    SELECT model_name, least(floor(probability * 10), 9)::INT AS band, count(*) AS answers,
        sum(label)::BIGINT AS correct, avg(probability) AS mean_probability, avg(label) AS accuracy
    FROM scored GROUP BY ALL
)
SELECT *, sum(correct) OVER higher / nullif(sum(correct) OVER model, 0) AS true_positive_rate,
    sum(answers - correct) OVER higher / nullif(sum(answers - correct) OVER model, 0) AS false_positive_rate
FROM bands WINDOW model AS (PARTITION BY model_name), higher AS (PARTITION BY model_name ORDER BY band DESC)
"""
