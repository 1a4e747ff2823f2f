-- What approx_weekly_reach estimates.
WITH covered AS (
    SELECT local_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS report_date, email_type, address
    FROM ${normalized_mail}
    WHERE address IS NOT NULL AND date_created IS NOT NULL
)
SELECT report_date, email_type, count(*) AS mails, count(DISTINCT address) AS recipients
FROM covered
GROUP BY ALL
