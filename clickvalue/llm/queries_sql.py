"""Reference implementations in DuckDB SQL of the two exact deduplication queries."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, list(word) OVER twenty AS run FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 20
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place + 1:place + 5], ' ')
        FOR place IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles FROM texts
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT links.doc_id, reached FROM links JOIN reachable ON other_id = reachable.doc_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id
FROM sets JOIN reachable USING (doc_id) GROUP BY doc_id
"""
