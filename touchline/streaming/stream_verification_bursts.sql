WITH codes AS (
    SELECT address, date_created,
           date_created - lag(date_created) OVER (PARTITION BY address ORDER BY date_created) AS gap
    FROM ${normalized_mail}
    WHERE email_type = 'VERIFICATION_CODE' AND address IS NOT NULL AND date_created IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 10 MINUTE)
               OVER (PARTITION BY address ORDER BY date_created) AS burst
    FROM codes
)
SELECT address, min(date_created) AS first_sent, max(date_created) AS last_sent,
       count(*) AS codes_sent
FROM numbered
GROUP BY address, burst
HAVING count(*) >= 5
