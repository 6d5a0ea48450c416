"""DuckDB SQL equivalents of the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _build_ngram_starts_sql(width: int) -> str:
    """Build SQL for the n-gram start positions in `words`. A non-empty list shorter than `width` yields one n-gram."""
    return (
        f"generate_series(1, greatest(len(words) - {width - 1}, least(len(words), 1)))"
    )


EXACT_DUPLICATES = f"""SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
    FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT_SQL})"""

BENCHMARK_OVERLAP = f"""WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    phrases AS (
        SELECT DISTINCT item_id, words[start : start + 12] AS phrase
        FROM (SELECT *, unnest({_build_ngram_starts_sql(13)}) AS start FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark))),
    passages AS (
        SELECT doc_id, unnest(list_transform(range(1, len(words) - size + 2),
            lambda start: {{'start': start, 'phrase': words[start : start + size - 1]}}), max_depth := 2)
        FROM texts, (SELECT DISTINCT len(phrase) AS size FROM phrases)),
    hits AS (
        SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + len(phrase))) AS position
        FROM passages JOIN phrases USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
