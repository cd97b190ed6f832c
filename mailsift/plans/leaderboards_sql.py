"""DuckDB SQL equivalents of the queries in `leaderboards`."""

from mailsift.plans.evaluation_sql import (
    EVALUATE_RUNS,
    coalesce_zero_sql,
    binary_metrics_sql,
)
from mailsift.plans.scoring_sql import PARSE_REPLIES, SCORE_WITH_PLUGIN_MODEL
from mailsift.sources.schemas import METRICS

_METRIC_COLUMNS = ", ".join(
    f"if(isnan(metrics.{m}), NULL, metrics.{m}) AS {m}" for m in METRICS
)

LEADERBOARD_UPSERT = f"""
SELECT model, run_id, {_METRIC_COLUMNS}, entry_no, extras
FROM leaderboard_log
QUALIFY row_number() OVER (PARTITION BY model, run_id ORDER BY entry_no DESC) = 1
"""

LEADERBOARD_REFRESH = f"""
WITH stored AS (SELECT * EXCLUDE (entry_no, extras) FROM ({LEADERBOARD_UPSERT})),
fresh AS (SELECT * EXCLUDE (split, n) FROM ({EVALUATE_RUNS}) WHERE split = 'test')
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN fresh USING (model, run_id)
UNION ALL SELECT *, 'replaced' FROM fresh SEMI JOIN stored USING (model, run_id)
UNION ALL SELECT *, 'added' FROM fresh ANTI JOIN stored USING (model, run_id)
"""

PUBLISH_PREDICTIONS = f"""
WITH models(model) AS (VALUES ('plugin'), ('chat')),
judged AS (
    SELECT model, label, score FROM corpus CROSS JOIN models
    LEFT JOIN (SELECT 'plugin' AS model, msg_no, score FROM ({SCORE_WITH_PLUGIN_MODEL})
               UNION ALL SELECT 'chat', msg_no, pred FROM ({PARSE_REPLIES})) USING (model, msg_no)
    WHERE split = 'test' AND label IN (0, 1)
),
scored AS (SELECT * FROM judged WHERE score IS NOT NULL),
coverage AS (
    SELECT model, [{{metric: 'n_scored', amount: count(score)::DOUBLE}},
                   {{metric: 'n_unscored', amount: count(label) - count(score)}}] AS extras
    FROM models LEFT JOIN judged USING (model) GROUP BY model
),
fresh AS (
    SELECT model, 'manual' AS run_id, {coalesce_zero_sql(*METRICS)}, extras
    FROM coverage LEFT JOIN ({binary_metrics_sql("scored", "model")}) USING (model)
)
SELECT * EXCLUDE (entry_no) FROM ({LEADERBOARD_UPSERT}) ANTI JOIN fresh USING (model, run_id)
UNION ALL SELECT * FROM fresh
"""

LEADERBOARD_RANKING = f"""
SELECT * EXCLUDE (entry_no, extras),
       CASE WHEN f1 IS NOT NULL THEN rank() OVER (ORDER BY f1 DESC NULLS LAST) END AS overall_rank,
       CASE WHEN f1 IS NOT NULL
            THEN rank() OVER (PARTITION BY model ORDER BY f1 DESC NULLS LAST) END AS model_rank
FROM ({LEADERBOARD_UPSERT})
"""
