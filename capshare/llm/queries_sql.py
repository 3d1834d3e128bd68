"""DuckDB SQL equivalents of the jobs in `queries` that can be expressed in SQL."""

RULE_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           length(regexp_replace(body, '\P{Lu}', '', 'g')) AS n_capitals,
           length(regexp_replace(body, '\P{Nd}', '', 'g')) AS n_digits
    FROM split LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, (n_words < 50)::BIGINT AS few_words,
           (100 * n_repeat_words > 50 * n_words)::BIGINT AS phrases,
           (100 * n_dup_lines > 30 * n_lines)::BIGINT AS dup_lines,
           (100 * n_symbols > 10 * n_words)::BIGINT AS symbols,
           (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::BIGINT AS odd_length,
           (100 * n_letters < 60 * word_chars)::BIGINT AS few_letters,
           (100 * n_capitals > 50 * n_letters)::BIGINT AS capitals,
           (100 * n_digits > 25 * word_chars)::BIGINT AS digits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       few_words + phrases > 0 AS base_failed,
       few_words + phrases + symbols + few_letters + capitals = 0
           AND dup_lines + odd_length + digits <= 1 AS kept,
       few_words + 2 * phrases + 4 * dup_lines + 8 * symbols + 16 * odd_length + 32 * few_letters
           + 64 * capitals + 128 * digits AS failure_bits,
       'standard-1' AS policy_version
FROM judged
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
