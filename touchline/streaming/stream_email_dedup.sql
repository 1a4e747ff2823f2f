SELECT DISTINCT address, email_type, date_created
FROM ${normalized_mail}
WHERE address IS NOT NULL AND date_created IS NOT NULL
