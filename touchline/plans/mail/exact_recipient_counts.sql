-- The counts of which frequent_recipients finds and estimates the largest.
SELECT email_type, address,
       count(*) AS mails,
       sum(count(*)) OVER (PARTITION BY email_type)::BIGINT AS type_mails
FROM ${normalized_mail}
WHERE address IS NOT NULL
GROUP BY email_type, address
