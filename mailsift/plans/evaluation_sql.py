"""DuckDB reference queries for `evaluation`."""

from mailsift.plans.features_sql import term_counts_sql
from mailsift.plans.scoring_sql import LINEAR_SCORE, PARSE_REPLIES, SCORED_OUTPUTS
from mailsift.sources.schemas import METRICS

RUN_KEY = "model, run_id, split"
VALID_OUTPUTS = (
    f"(SELECT * FROM ({SCORED_OUTPUTS}) WHERE label IN (0, 1) AND score IS NOT NULL)"
)


def share(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts_sql(threshold: str = "0.5") -> str:
    return f"""count(*) FILTER (score >= {threshold} AND label = 1) AS tp,
       count(*) FILTER (score >= {threshold} AND label = 0) AS fp,
       count(*) FILTER (score < {threshold} AND label = 1) AS fn,
       count(*) FILTER (score < {threshold} AND label = 0) AS tn"""


PRECISION_RECALL_F1 = f"""{share("tp", "tp + fp")} AS precision,
       {share("tp", "tp + fn")} AS recall, {share("2 * tp", "2 * tp + fp + fn")} AS f1"""


def binary_metrics_sql(scored_table: str, group_cols: str) -> str:
    """Build a binary metrics query, using rank-based ROC-AUC and average precision as PR-AUC."""
    return f"""
SELECT {group_cols}, n, (tp + tn) / n AS accuracy, {PRECISION_RECALL_F1},
       {share("pairs_won", "(tp + fn) * (fp + tn)")} AS roc_auc, coalesce(precisions, 0) AS pr_auc
FROM (
    SELECT {group_cols}, count(*) AS n, {confusion_counts_sql()},
           sum(not_above - tied / 2) FILTER (label = 1) AS pairs_won,
           avg(precision_here) FILTER (label = 1) AS precisions
    FROM (
        SELECT *, sum(1 - label) OVER (PARTITION BY {group_cols} ORDER BY score) AS not_above,
               sum(1 - label) OVER (PARTITION BY {group_cols}, score) AS tied,
               avg(label) OVER (PARTITION BY {group_cols} ORDER BY score DESC) AS precision_here
        FROM {scored_table})
    GROUP BY {group_cols})"""


def coalesce_zero_sql(*columns: str) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns)


EVALUATE_RUNS = binary_metrics_sql(VALID_OUTPUTS, RUN_KEY)

EVALUATE_SAVED_MODELS = f"""
WITH scored AS (
    SELECT model, label, score FROM ({LINEAR_SCORE}) JOIN corpus USING (msg_no)
    WHERE split = 'test' AND label IN (0, 1)
)
SELECT model, 'manual' AS run_id, {coalesce_zero_sql("n", *METRICS)}
FROM saved_models LEFT JOIN ({binary_metrics_sql("scored", "model")}) USING (model)
"""

CHAT_MODEL_METRICS = f"""
WITH judged AS (
    SELECT split, label, pred AS score FROM corpus LEFT JOIN ({PARSE_REPLIES}) USING (msg_no)
    WHERE split IN ('train', 'val', 'test') AND label IN (0, 1)
),
answered AS (SELECT * FROM judged WHERE score IS NOT NULL)
SELECT split, {coalesce_zero_sql("n")}, n_unanswered, {coalesce_zero_sql(*METRICS)}
FROM (SELECT split, count(*) FILTER (score IS NULL) AS n_unanswered FROM judged GROUP BY split)
LEFT JOIN ({binary_metrics_sql("answered", "split")}) USING (split)
"""

CONFUSION_MATRIX = f"""
SELECT {RUN_KEY}, cell.label, cell.pred,
       count(*) FILTER (usable.label = cell.label AND usable.pred = cell.pred) AS n
FROM {VALID_OUTPUTS} AS usable, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(label, pred)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT {RUN_KEY}, class_name, {PRECISION_RECALL_F1}, tp + fn AS support
    FROM (
        SELECT {RUN_KEY}, class_name, count(*) FILTER (label = class AND pred = class) AS tp,
               count(*) FILTER (label <> class AND pred = class) AS fp,
               count(*) FILTER (label = class AND pred <> class) AS fn
        FROM {VALID_OUTPUTS}, (VALUES (0, 'legitimate'), (1, 'phishing')) AS names(class, class_name)
        GROUP BY ALL)
)
SELECT * FROM classes
UNION ALL
SELECT {RUN_KEY}, 'weighted', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY {RUN_KEY}
"""

_POINTS = f"""
SELECT DISTINCT {RUN_KEY}, dense_rank() OVER down AS point_no, score AS threshold,
       avg(label) OVER down AS precision,
       {share("sum(label) OVER down", "sum(label) OVER whole")} AS tpr,
       {share("sum(1 - label) OVER down", "sum(1 - label) OVER whole")} AS fpr
FROM {VALID_OUTPUTS}
WINDOW whole AS (PARTITION BY {RUN_KEY}), down AS (PARTITION BY {RUN_KEY} ORDER BY score DESC)
UNION ALL
SELECT DISTINCT {RUN_KEY}, 0, NULL, 1, 0, 0 FROM {VALID_OUTPUTS}
"""

PR_CURVE = (
    f"SELECT {RUN_KEY}, point_no, threshold, precision, tpr AS recall FROM ({_POINTS})"
)

ROC_CURVE = f"SELECT {RUN_KEY}, point_no, threshold, fpr, tpr FROM ({_POINTS})"

CALIBRATION_BINS = f"""
SELECT {RUN_KEY}, len(list_filter(range(1, 10), lambda edge: score >= edge / 10))::INT AS bin,
       count(*) AS n, avg(score) AS mean_score, avg(label) AS phishing_rate
FROM {VALID_OUTPUTS}
GROUP BY ALL
"""

CALIBRATION_SUMMARY = f"""
WITH gaps AS (
    SELECT {RUN_KEY}, sum(n * abs(mean_score - phishing_rate)) / sum(n) AS mean_gap,
           max(abs(mean_score - phishing_rate)) AS max_gap
    FROM ({CALIBRATION_BINS}) GROUP BY ALL
)
SELECT *
FROM (SELECT {RUN_KEY}, count(*) AS n, avg((score - label) ^ 2) AS brier FROM {VALID_OUTPUTS} GROUP BY ALL)
JOIN gaps USING ({RUN_KEY})
"""

THRESHOLD_SWEEP = f"""
SELECT *, {PRECISION_RECALL_F1}
FROM (
    SELECT {RUN_KEY}, pct::INT AS threshold_pct, {confusion_counts_sql("pct / 100")}
    FROM {VALID_OUTPUTS}, range(101) AS grid(pct)
    GROUP BY ALL)
"""

TUNE_THRESHOLD = f"""
WITH sweep AS ({THRESHOLD_SWEEP}),
chosen AS (
    SELECT model, run_id, threshold_pct, f1 AS val_f1 FROM sweep WHERE split = 'val'
    QUALIFY row_number() OVER (PARTITION BY model, run_id ORDER BY f1 DESC, threshold_pct DESC) = 1
),
usual AS (
    SELECT model, run_id, f1 AS default_test_f1 FROM sweep
    WHERE split = 'test' AND threshold_pct = 50
)
SELECT chosen.*, precision AS test_precision, recall AS test_recall, f1 AS test_f1, default_test_f1
FROM chosen JOIN sweep USING (model, run_id, threshold_pct) JOIN usual USING (model, run_id)
WHERE split = 'test'
"""

ALARM_BUDGET_THRESHOLDS = f"""
SELECT {RUN_KEY}, alarms_per_1000, threshold, tpr AS recall, fpr
FROM ({ROC_CURVE}), (VALUES (1), (10), (50)) AS budgets(alarms_per_1000)
WHERE fpr <= alarms_per_1000 / 1000
QUALIFY row_number() OVER (PARTITION BY {RUN_KEY}, alarms_per_1000 ORDER BY tpr DESC, point_no) = 1
"""

ERROR_ANALYSIS = f"""
WITH errors AS (
    SELECT model, run_id, if(label = 0, 'false_positive', 'false_negative') AS error_kind,
           (row_number() OVER (PARTITION BY model, run_id, label
                               ORDER BY if(label = 0, -score, score), output_no))::INT AS place,
           msg_no, score
    FROM {VALID_OUTPUTS} WHERE split = 'test' AND pred <> label
)
SELECT errors.*, subject, body_clean FROM errors LEFT JOIN corpus USING (msg_no) WHERE place <= 50
"""

MISLEADING_TERMS = f"""
WITH misjudged AS (
    SELECT model, msg_no, label FROM ({LINEAR_SCORE}) JOIN corpus USING (msg_no)
    WHERE split = 'test' AND label IN (0, 1) AND pred <> label
),
parts AS (
    SELECT model, label, term, n * idf * if(label = 0, weight, -weight)
           / nullif(sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY model, msg_no)), 0) AS part
    FROM misjudged JOIN ({term_counts_sql("corpus")}) USING (msg_no)
    JOIN saved_terms USING (model, term)
)
SELECT model, if(label = 0, 'false_positive', 'false_negative') AS error_kind,
       (row_number() OVER strongest_first)::INT AS place, term, n_messages, push
FROM (
    SELECT model, label, term, count(*) AS n_messages, sum(part) AS push
    FROM parts WHERE part > 0 GROUP BY ALL)
WINDOW strongest_first AS (PARTITION BY model, label ORDER BY round(push, 9) DESC, term)
QUALIFY place <= 25
"""

HARD_MESSAGES = f"""
WITH verdicts AS (
    SELECT msg_no, count(*) AS n_outputs, count(*) FILTER (pred <> label) AS n_wrong,
           (count(DISTINCT model) FILTER (pred <> label))::INT AS n_models_wrong,
           avg(score) AS mean_score
    FROM {VALID_OUTPUTS} GROUP BY msg_no
)
SELECT msg_no, id, label, n_outputs, n_wrong, n_models_wrong, mean_score
FROM verdicts LEFT JOIN corpus USING (msg_no)
WHERE n_wrong > n_outputs / 2
"""

METRICS_BY_SLICE = f"""
WITH sliced AS (
    SELECT model, run_id, source_dataset, coalesce(body_is_html, false) AS body_is_html,
           usable.label, score
    FROM {VALID_OUTPUTS} AS usable JOIN corpus USING (msg_no) WHERE usable.split = 'test'
)
{binary_metrics_sql("sliced", "model, run_id, source_dataset, body_is_html")}
"""
