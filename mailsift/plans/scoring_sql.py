"""DuckDB SQL equivalents of the queries in `scoring`."""

from mailsift.functions.prompts import FEW_SHOT_EXAMPLES, INSTRUCTION
from mailsift.plans.features_sql import TOKENS, term_counts_sql
from mailsift.plans.ingestion_sql import lower_sql, trim_sql


def linear_scores_sql(table: str) -> str:
    """Build SQL that scores each message with each saved model.

    Sums are ordered by term so that identical texts get identical scores.
    """
    return f"""
SELECT model, msg_no, intercept + coalesce(dot / nullif(sqrt(squares), 0), 0) AS margin,
       1 / (1 + exp(-margin)) AS score, (score >= 0.5)::INT AS pred
FROM {table} CROSS JOIN saved_models
LEFT JOIN (
    SELECT model, msg_no, list_sum(list(n * idf * weight ORDER BY term)) AS dot,
           list_sum(list((n * idf) ^ 2 ORDER BY term)) AS squares
    FROM ({term_counts_sql(table)}) JOIN saved_terms USING (term)
    GROUP BY model, msg_no
) USING (model, msg_no)"""


LINEAR_SCORE = linear_scores_sql("corpus")

SCORED_OUTPUTS = """
SELECT * EXCLUDE (raw), CASE WHEN raw BETWEEN 0 AND 1 AND NOT isnan(raw) THEN raw END AS score,
       (score >= 0.5)::INT AS pred
FROM (
    SELECT *, CASE WHEN probability IS NOT NULL THEN probability
                   WHEN margin IS NOT NULL THEN 1 / (1 + exp(-margin))
                   WHEN len(logits) = 2 THEN 1 / (1 + exp(-(logits[2] - logits[1]))) END AS raw
    FROM model_outputs)
"""

SCORE_OUTPUTS = f"SELECT output_no, score, pred FROM ({SCORED_OUTPUTS})"

SCORE_WITH_PLUGIN_MODEL = f"""
WITH extremes AS (
    SELECT msg_no, -min(coalesce(weight, 0)) AS legitimate, max(coalesce(weight, 0)) AS phishing
    FROM (SELECT msg_no, unnest({TOKENS}[:512]) AS term FROM corpus)
    LEFT JOIN (SELECT * FROM saved_terms WHERE model = 'nb') USING (term)
    GROUP BY msg_no
)
SELECT msg_no, 1 / (1 + exp(coalesce(legitimate - phishing, 0))) AS score,
       (score >= 0.5)::INT AS pred
FROM corpus LEFT JOIN extremes USING (msg_no)
"""

_MESSAGE = "left(coalesce(body_clean, ''), 4000)"
_EXAMPLE_TURNS = ", ".join(
    f"{{role: 'user', content: $${example}$$}}, {{role: 'assistant', content: '{answer}'}}"
    for example, answer in FEW_SHOT_EXAMPLES
)

BUILD_PROMPTS = f"""
SELECT msg_no, {_MESSAGE} AS message, message <> coalesce(body_clean, '') AS was_cut,
       [{{role: 'system', content: $${INSTRUCTION}$$}}, {_EXAMPLE_TURNS},
        {{role: 'user', content: message}}] AS turns
FROM corpus
"""

_ANSWER = lower_sql(trim_sql("reply"))
_PREDICTION = f"(contains({_ANSWER}, 'phishing') OR {_ANSWER} = '1')::INT"

CLASSIFY_WITH_CALLER = f"""
SELECT msg_no,
       CASE WHEN length(turn) % 50 = 49 THEN 3 WHEN length(turn) % 10 = 9 THEN 2
            ELSE 1 END AS tries,
       CASE WHEN tries = 3 THEN NULL WHEN contains(turn, '<url>') THEN 'Phishing.'
            WHEN contains(turn, 'verify') THEN '1' ELSE 'legitimate' END AS reply,
       {_PREDICTION} AS pred
FROM (SELECT msg_no, {_MESSAGE} AS turn FROM corpus)
"""

PARSE_REPLIES = f"""
SELECT msg_no, tries, replies[tries] AS reply, {_PREDICTION} AS pred
FROM (
    SELECT msg_no, list(reply ORDER BY call_no)[:3] AS replies,
           CASE WHEN replies[1] IS NOT NULL THEN 1 WHEN replies[2] IS NOT NULL THEN 2
                ELSE len(replies) END::INT AS tries
    FROM (SELECT DISTINCT * FROM chat_calls)
    GROUP BY msg_no)
"""

CHAT_FAILURE_REPORT = f"""
SELECT failure, count(DISTINCT call_no) AS n_tries, count(DISTINCT msg_no) AS n_messages,
       count(DISTINCT msg_no) FILTER (pred IS NULL) AS n_unanswered
FROM chat_calls JOIN ({PARSE_REPLIES}) USING (msg_no)
WHERE chat_calls.reply IS NULL
GROUP BY failure
"""
