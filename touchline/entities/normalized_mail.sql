-- The mail log with type and address in one spelling, and the local day of sending.
SELECT upper(rtrim(email_type, ' ')) AS email_type,
       lower(rtrim(to_email, ' ')) AS address,
       date_created,
       timezone('America/New_York', timezone('UTC', date_created))::DATE AS local_date
FROM email_logs
