"""Unoptimized DuckDB SQL reference implementations of selected corpus queries."""

_LOWER_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_LINES_CTE = rf"""
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           coalesce(CAST(doc_id AS VARCHAR), 'text ' || md5(coalesce(text, ''))) AS document
    FROM documents
),
split AS (
    SELECT row_no, document, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_no, document, source, string_split(body, chr(10)) AS parts FROM numbered)
),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'), {_LOWER_TRANSLATE_ARGS})
              AS line_key
    FROM split
)"""

DEDUPLICATED_LINES = f"""
WITH {_LINES_CTE},
repeated AS (
    SELECT line_key, true AS dropped FROM lines WHERE line_key <> ''
    GROUP BY line_key HAVING count(DISTINCT document) >= 10
),
kept AS (
    SELECT row_no, count(*) AS n_lines, count(dropped) AS n_dropped,
           string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL) AS kept_text
    FROM lines LEFT JOIN repeated USING (line_key) GROUP BY row_no
)
SELECT doc_id, n_lines, n_dropped, sha256(coalesce(kept_text, '')) AS kept_sha256
FROM numbered JOIN kept USING (row_no)
"""

DOCUMENT_QUALITY = rf"""
WITH {_LINES_CTE},
worded AS (SELECT * FROM lines WHERE line_key <> ''),
hosts AS (SELECT source, count(DISTINCT document) AS n FROM worded GROUP BY source),
uses AS (SELECT source, line_key, count(DISTINCT document) AS n FROM worded GROUP BY ALL),
by_line AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (uses.n > 5 AND uses.n > least(0.005 * hosts.n, 100)) AS n_lost,
           sum(length(worded.line_key))
               FILTER (uses.n > 5 AND uses.n > least(0.005 * hosts.n, 100)) AS lost
    FROM worded
    JOIN hosts ON hosts.source IS NOT DISTINCT FROM worded.source
    JOIN uses ON uses.source IS NOT DISTINCT FROM worded.source AND uses.line_key = worded.line_key
    GROUP BY row_no
),
words AS (
    SELECT row_no, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_no, regexp_extract_all(body, '[^ \x09-\x0D]+') AS parts FROM numbered)
),
by_word AS (SELECT row_no, count(*) AS n, sum(length(word)) AS chars FROM words GROUP BY row_no),
triples AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, place + unnest([0, 1, 2]) AS place FROM repeats) GROUP BY row_no
),
measured AS (
    SELECT doc_id, coalesce(by_word.n, 0) AS n_words,
           CAST(coalesce(chars, 0) AS BIGINT) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
           coalesce(n_lost, 0) AS n_boilerplate_lines,
           2 * coalesce(lost, 0) > length(body) AS depleted
    FROM numbered LEFT JOIN by_word USING (row_no) LEFT JOIN by_line USING (row_no)
    LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept, n_boilerplate_lines, depleted
FROM measured
"""

URL_VERDICTS = rf"""
WITH sites(site_host, site_path, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
patterns AS (
    SELECT '^' || word || '^' AS pattern, '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)' AS regex
    FROM unnest(['casino', 'bets', 'betting', 'poker', 'spam', 'pills', 'viagra', 'adult', 'porn',
                 'xxx', 'ads', 'adserver']) AS listed(word)
    UNION ALL
    VALUES ('/wp-login.php', '/wp-login\.php'),
           ('/cart^*^add^', '(?s)/cart[^a-z0-9].*[^a-z0-9]add([^a-z0-9]|$)')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1), {_LOWER_TRANSLATE_ARGS}) AS address
    FROM pages
),
matched AS (
    SELECT page_id, host, path,
           (SELECT arg_max([site_host || site_path, action], length(site_host || site_path))
            FROM sites
            WHERE ends_with('.' || host, '.' || site_host) AND starts_with(path, site_path)
           ) AS site,
           (SELECT min(pattern) FROM patterns WHERE regexp_matches(address, regex)) AS unwanted
    FROM parts
)
SELECT page_id, host, path, site[1] AS rule,
       coalesce(site[2], if(unwanted IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, unwanted, NULL) AS pattern
FROM matched
"""
