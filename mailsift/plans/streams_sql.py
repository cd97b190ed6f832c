"""DuckDB SQL equivalents of the final output tables of `streams`."""

from mailsift.plans.cleaning_sql import CLEAN_MESSAGES, CLEANED_OF_ANY_LENGTH, HAS_HTML
from mailsift.plans.datasets_sql import MERGE_DEDUP
from mailsift.plans.evaluation_sql import (
    PRECISION_RECALL_F1,
    RUN_KEY,
    VALID_OUTPUTS,
    confusion_counts_sql,
)
from mailsift.plans.leaderboards_sql import LEADERBOARD_UPSERT
from mailsift.plans.scoring_sql import linear_scores_sql

STREAM_CLEAN_MESSAGES = f"""
SELECT row_no, id, body_is_html, body_clean, label
FROM ({CLEAN_MESSAGES}) WHERE source_dataset = 'analyst'
"""

STREAM_MERGE_DEDUP = f"SELECT * EXCLUDE (n_copies) FROM ({MERGE_DEDUP})"

STREAM_SCORE_MESSAGES = f"""
WITH captures AS (
    SELECT row_no AS msg_no, body_clean
    FROM ({CLEANED_OF_ANY_LENGTH}) WHERE source_dataset = 'analyst'
)
SELECT msg_no AS row_no, score, pred FROM ({linear_scores_sql("captures")}) WHERE model = 'lr'
"""

STREAM_DAILY_PROFILE = f"""
SELECT captured_at::DATE AS capture_day, count(*) AS n,
       count(*) FILTER (label = 1) AS n_phishing, count(*) FILTER (label = 0) AS n_legitimate,
       count(*) FILTER (body_is_html OR {HAS_HTML}) AS n_html
FROM (SELECT DISTINCT * FROM analyst_feed)
WHERE captured_at IS NOT NULL
GROUP BY capture_day
"""

STREAM_RUN_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, {PRECISION_RECALL_F1}
FROM (SELECT {RUN_KEY}, {confusion_counts_sql()} FROM {VALID_OUTPUTS} GROUP BY ALL)
"""

STREAM_LEADERBOARD_UPSERT = f"SELECT * EXCLUDE (extras) FROM ({LEADERBOARD_UPSERT})"
