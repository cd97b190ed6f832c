"""DuckDB SQL equivalents of the queries in `training` that have a closed-form solution."""

from mailsift.plans.evaluation_sql import coalesce_zero_sql, binary_metrics_sql
from mailsift.plans.features_sql import (
    CLASS_MASS_CTE,
    IS_TRAINING,
    TERM_COUNTS,
    tfidf_ctes,
)

# Requires `tfidf_ctes`. Adds `weights` and `scored` (naive Bayes scores of all labelled messages).
_NAIVE_BAYES_CTES = f"""{CLASS_MASS_CTE},
weights AS (
    SELECT label, term, mass, ln((mass + 1) / fsum(mass + 1) OVER (PARTITION BY label)) AS log_prob
    FROM class_mass WHERE n_rows > 0
),
evidence AS (
    SELECT msg_no, list_sum(list(n * idf * log_ratio ORDER BY term))
                   / sqrt(list_sum(list((n * idf) ^ 2 ORDER BY term))) AS log_odds
    FROM counts JOIN vocabulary USING (term)
    JOIN (SELECT term, sum(if(label = 1, log_prob, -log_prob)) AS log_ratio
          FROM weights GROUP BY term) USING (term)
    GROUP BY msg_no
),
prior AS (
    SELECT sum(label) / sum(1 - label) AS odds, count(*) AS n_train
    FROM training HAVING count(DISTINCT label) = 2
),
scored AS (
    SELECT msg_no, source_dataset, split, label,
           1 / (1 + exp(-ln(odds) - round(coalesce(log_odds, 0), 12))) AS score
    FROM corpus LEFT JOIN evidence USING (msg_no) CROSS JOIN prior
    WHERE label IN (0, 1)
)"""

_METRIC_COLUMNS = coalesce_zero_sql("accuracy", "f1", "roc_auc")

CLASS_WEIGHTS = f"""
SELECT label, count(*) AS n, sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS weight
FROM corpus WHERE {IS_TRAINING} GROUP BY label
"""

NAIVE_BAYES_WEIGHTS = f"WITH {tfidf_ctes()}, {_NAIVE_BAYES_CTES} SELECT * FROM weights"

TRAIN_NAIVE_BAYES = f"""
WITH {tfidf_ctes()}, {_NAIVE_BAYES_CTES}
SELECT msg_no, label, score, (score >= 0.5)::INT AS pred FROM scored WHERE split = 'val'
"""


def _ablation_sql(ngram_max: int, max_features: int) -> str:
    counts_sql = f"SELECT * FROM ({TERM_COUNTS}) WHERE len(string_split(term, ' ')) <= {ngram_max}"
    return f"""(
WITH {tfidf_ctes(counts_sql, max_features=max_features)}, {_NAIVE_BAYES_CTES}
SELECT {ngram_max} AS ngram_max, {max_features} AS max_features,
       (SELECT count(*) FROM vocabulary)::INT AS n_features, coalesce(n, 0) AS n_val, {_METRIC_COLUMNS}
FROM prior LEFT JOIN ({binary_metrics_sql("scored", "split")}) ON split = 'val')"""


FEATURE_ABLATION = " UNION ALL ".join(
    _ablation_sql(ngram_max, size)
    for ngram_max in (1, 2)
    for size in (1_000, 10_000, 100_000)
)


def _transfer_sql(source: str) -> str:
    ctes = tfidf_ctes(is_training=f"{IS_TRAINING} AND source_dataset = '{source}'")
    return f"""(
WITH {ctes}, {_NAIVE_BAYES_CTES}
SELECT '{source}' AS train_source, test_source, n_train, coalesce(n, 0) AS n_test, {_METRIC_COLUMNS}
FROM prior CROSS JOIN (VALUES ('mail'), ('analyst')) AS targets(test_source)
LEFT JOIN ({binary_metrics_sql("scored", "split, source_dataset")})
ON split = 'test' AND source_dataset = test_source)"""


CROSS_SOURCE_TRANSFER = " UNION ALL ".join(map(_transfer_sql, ("mail", "analyst")))
