-- Mail of the five types that the reports count.
SELECT *
FROM ${normalized_mail}
WHERE email_type IN (
    'TRAINING_REMINDER', 'REG_REMINDER', 'BGC_REMINDER', 'VERIFICATION_CODE', 'CONTENT_PACKAGES'
)
