"""DuckDB reference queries for `features`, including exact counts for its approximate results."""

from mailsift.plans.ingestion_sql import SPACES, lower_sql

IS_TRAINING = "split = 'train' AND label IN (0, 1)"
_TEXT = lower_sql("coalesce(body_clean, '')")
TOKENS = rf"regexp_extract_all({_TEXT}, '[\p{{L}}\p{{N}}_]{{2,}}')"
_CHARACTERS = f"regexp_extract_all(regexp_replace({_TEXT}, '[{SPACES}]{{2,}}', ' ', 'g'), '(?s).')"


def term_counts_sql(
    messages: str = "corpus", units: str = TOKENS, joiner: str = " "
) -> str:
    """Build a query for per-message unigram and bigram counts (`msg_no`, `term`, `n`)."""
    return f"""
SELECT msg_no, term, count(*) AS n
FROM (
    SELECT msg_no, unnest([unit, unit || '{joiner}' || following]) AS term
    FROM (
        SELECT *, lead(unit) OVER (PARTITION BY msg_no ORDER BY place) AS following
        FROM (SELECT msg_no, generate_subscripts(units, 1) AS place, unnest(units) AS unit
              FROM (SELECT msg_no, {units} AS units FROM {messages}))))
WHERE term IS NOT NULL
GROUP BY ALL"""


TERM_COUNTS = term_counts_sql()


def tfidf_ctes(
    counts_sql: str = TERM_COUNTS,
    is_training: str = IS_TRAINING,
    max_features: int = 100_000,
    is_kept: str = "true",
    tf: str = "n",
) -> str:
    """Build the `counts`, `training`, `vocabulary` and `features` CTEs."""
    return f"""
counts AS ({counts_sql}),
training AS (SELECT msg_no, label FROM corpus WHERE {is_training}),
frequent AS (
    SELECT term, sum(n)::BIGINT AS total_count, count(*) AS doc_count
    FROM counts JOIN training USING (msg_no)
    GROUP BY term HAVING {is_kept} ORDER BY total_count DESC, term LIMIT {max_features}
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, total_count, doc_count,
           ln((1 + (SELECT count(*) FROM training)) / (1 + doc_count)) + 1 AS idf
    FROM frequent
),
features AS (
    SELECT msg_no, term, term_id,
           {tf} * idf / sqrt(fsum(({tf} * idf) ^ 2) OVER (PARTITION BY msg_no)) AS tfidf
    FROM counts JOIN vocabulary USING (term)
)"""


# Requires `tfidf_ctes`. Sums TF-IDF for every (label, term) pair and adds the label's row count.
CLASS_MASS_CTE = """
class_mass AS (
    SELECT label, term, coalesce(mass, 0) AS mass,
           (SELECT count(*) FROM training WHERE training.label = classes.label) AS n_rows
    FROM vocabulary CROSS JOIN (VALUES (0), (1)) AS classes(label)
    LEFT JOIN (SELECT label, term, fsum(tfidf) AS mass
               FROM features JOIN training USING (msg_no) GROUP BY ALL) USING (label, term)
)"""

TOKENIZE_WORDS = (
    f"SELECT msg_no, {TOKENS} AS tokens, len(tokens)::INT AS n_tokens FROM corpus"
)

TFIDF_VOCABULARY = f"WITH {tfidf_ctes()} SELECT * FROM vocabulary"

TFIDF_TRANSFORM = f"WITH {tfidf_ctes()} SELECT * FROM features"

_PRUNED_SUBLINEAR_CTES = tfidf_ctes(
    term_counts_sql(
        units=f"[t FOR t IN {TOKENS} IF t NOT IN ('the', 'to', 'and', 'of')]"
    ),
    is_kept="doc_count BETWEEN 2 AND 0.4 * (SELECT count(*) FROM training)",
    tf="(1 + ln(n))",
)
TFIDF_WITH_OPTIONS = f"WITH {_PRUNED_SUBLINEAR_CTES} SELECT * FROM features"

CHAR_NGRAM_TFIDF = f"""
WITH {tfidf_ctes(term_counts_sql(units=_CHARACTERS, joiner=""))}
SELECT msg_no, term, tfidf FROM features
"""

TFIDF_APPLY_SAVED = f"""
WITH vocabulary AS (
    SELECT term, idf, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id
    FROM saved_terms WHERE model = 'lr'
),
cells AS (
    SELECT msg_no, term_id,
           n * idf / nullif(sqrt(fsum((n * idf) ^ 2) OVER (PARTITION BY msg_no)), 0) AS tfidf
    FROM ({TERM_COUNTS}) JOIN vocabulary USING (term)
),
vectors AS (
    SELECT msg_no, list(term_id ORDER BY term_id) AS term_ids,
           list(coalesce(tfidf, 0) ORDER BY term_id) AS tfidf
    FROM cells GROUP BY msg_no
)
SELECT msg_no, coalesce(term_ids, []) AS term_ids, coalesce(tfidf, []) AS tfidf
FROM corpus LEFT JOIN vectors USING (msg_no)
"""

TOP_TERMS_PER_CLASS = f"""
WITH {tfidf_ctes()}, {CLASS_MASS_CTE},
means AS (
    SELECT own.label, term, own.mass / own.n_rows AS mean_tfidf,
           other.mass / greatest(other.n_rows, 1) AS other_mean
    FROM class_mass AS own JOIN class_mass AS other USING (term)
    WHERE own.label <> other.label AND own.n_rows > 0
)
SELECT label, (row_number() OVER (
           PARTITION BY label ORDER BY round(mean_tfidf - other_mean, 9) DESC, term))::INT AS place,
       term, mean_tfidf, other_mean
FROM means
QUALIFY place <= 50
"""

VOCABULARY_COVERAGE = f"""
WITH {tfidf_ctes()},
per_message AS (
    SELECT msg_no, sum(n) AS occurrences, sum(n) FILTER (term_id IS NOT NULL) AS known
    FROM counts LEFT JOIN vocabulary USING (term) GROUP BY msg_no
)
SELECT split, count(*) AS n_messages, coalesce(sum(occurrences), 0)::BIGINT AS n_terms,
       n_terms - coalesce(sum(known), 0)::BIGINT AS n_unknown,
       n_unknown / nullif(n_terms, 0) AS unknown_rate, count(*) FILTER (known IS NULL) AS n_empty
FROM corpus LEFT JOIN per_message USING (msg_no)
WHERE split IN ('train', 'val', 'test')
GROUP BY split
"""

TOKEN_ID_SEQUENCES = f"""
WITH placed AS (
    SELECT msg_no, {IS_TRAINING} AS trains, generate_subscripts(tokens, 1) AS place,
           unnest(tokens) AS token
    FROM (SELECT *, {TOKENS} AS tokens FROM corpus)
),
vocabulary AS (
    SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token) + 1)::INT AS token_id
    FROM placed WHERE trains GROUP BY token QUALIFY token_id <= 30001
),
sequences AS (
    SELECT msg_no, list(coalesce(token_id, 1) ORDER BY place) AS known
    FROM placed LEFT JOIN vocabulary USING (token) WHERE place <= 512 GROUP BY msg_no
)
SELECT msg_no, coalesce(len(known), 0)::INT AS n_tokens,
       list_resize(coalesce(known, []), 512, 0) AS ids
FROM corpus LEFT JOIN sequences USING (msg_no)
"""

SUBWORD_ENCODE = rf"""
WITH RECURSIVE placed AS (
    SELECT msg_no, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT msg_no, regexp_extract_all({_TEXT}, '[\p{{L}}\p{{N}}]+|[^{SPACES}]') AS words
          FROM corpus)
),
cutting(word, rest, ids) AS (
    SELECT DISTINCT word, word, []::BIGINT[] FROM placed WHERE length(word) <= 100
    UNION ALL
    SELECT word, substring(rest, max(size) + 1), list_append(ids, arg_max(piece_id, size))
    FROM (SELECT *, unnest(range(1, length(rest) + 1)) AS size FROM cutting)
    JOIN word_pieces ON piece = if(len(ids) > 0, '##', '') || left(rest, size)
    GROUP BY word, rest, ids
),
texts AS (
    SELECT msg_no, flatten(list(coalesce(ids, [100]) ORDER BY place)) AS ids
    FROM placed LEFT JOIN (SELECT * FROM cutting WHERE rest = '') USING (word) GROUP BY msg_no
),
marked AS (
    SELECT msg_no, [101] || coalesce(ids[:510], []) || [102] AS ids
    FROM corpus LEFT JOIN texts USING (msg_no)
)
SELECT msg_no, len(ids)::INT AS n_ids, list_resize(ids, max(len(ids)) OVER (), 0) AS ids FROM marked
"""

EXACT_DISTINCT_TERMS = f"""
SELECT scope, if(contains(term, ' '), 2, 1) AS n_words, sum(n)::BIGINT AS n_occurrences,
       count(DISTINCT term) AS n_distinct
FROM ({TERM_COUNTS}) JOIN corpus USING (msg_no)
JOIN (VALUES ('mail'), ('analyst'), ('all')) AS scopes(scope) ON scope IN (source_dataset, 'all')
GROUP BY ALL
"""

EXACT_TRAINING_TERM_COUNTS = f"""
SELECT term, sum(n)::BIGINT AS total_count
FROM ({TERM_COUNTS}) JOIN corpus USING (msg_no)
WHERE {IS_TRAINING}
GROUP BY term
"""
