SELECT local_date, email_type, count(*) AS mails, max(date_created) AS last_sent
FROM ${normalized_mail}
WHERE date_created IS NOT NULL
GROUP BY ALL
