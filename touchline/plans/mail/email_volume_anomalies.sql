WITH types AS (
    SELECT unnest([
        'TRAINING_REMINDER', 'REG_REMINDER', 'BGC_REMINDER', 'VERIFICATION_CODE', 'CONTENT_PACKAGES'
    ]) AS email_type
), days AS (
    SELECT email_type,
           unnest(generate_series(DATE '2025-01-01', DATE '2026-01-10', INTERVAL 1 DAY))::DATE
               AS local_date
    FROM types
), sent AS (
    SELECT email_type, local_date, count(*) AS n FROM ${reported_mail} GROUP BY ALL
)
SELECT d.email_type, d.local_date,
       coalesce(sum(n) FILTER (s.local_date = d.local_date), 0)::BIGINT AS mails,
       coalesce(sum(n) FILTER (d.local_date - s.local_date IN (7, 14, 21, 28)), 0) / 4
           AS usual_mails,
       CASE WHEN mails > 2 * usual_mails THEN 'spike'
            WHEN 2 * mails < usual_mails THEN 'drop'
            ELSE 'normal'
       END AS verdict
FROM days d
LEFT JOIN sent s ON s.email_type = d.email_type
GROUP BY d.email_type, d.local_date
