SELECT address, count(*) AS mails, min(date_created) AS first_sent, max(date_created) AS last_sent,
       (address IN (SELECT lower(rtrim(login_user_name, ' ')) FROM accounts)) IS TRUE AS is_login
FROM ${normalized_mail}
ANTI JOIN ${email_contacts} USING (address)
WHERE address IS NOT NULL
GROUP BY address
