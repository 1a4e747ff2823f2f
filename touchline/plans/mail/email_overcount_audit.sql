WITH logged AS (SELECT address, row_number() OVER () AS log_row FROM ${weekly_mail})
SELECT org_id, season_id,
       count(*) AS reported_mails,
       count(DISTINCT log_row) AS logged_mails,
       count(DISTINCT address) AS recipients
FROM logged
JOIN ${address_credits} USING (address)
GROUP BY ALL
