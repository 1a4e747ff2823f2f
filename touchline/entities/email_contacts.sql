-- Contact rows that hold an e-mail address, active or not.
SELECT person_id,
       active_flag,
       lower(rtrim(contact_value, ' ')) AS address,
       lower(rtrim(contact_type_id, ' ')) = 'peml' AS is_primary
FROM contact_methods
WHERE lower(rtrim(contact_type_id, ' ')) IN ('peml', 'ateml')
