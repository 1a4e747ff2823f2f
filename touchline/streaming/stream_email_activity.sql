SELECT org_id, season_id, email_type, local_date - dayofweek(local_date)::INT AS week_start,
       count(*) AS mails
FROM ${reported_mail}
JOIN ${address_credits} USING (address)
WHERE date_created IS NOT NULL
GROUP BY ALL
