SELECT person_id,
       count(contact_value) AS phone_count,
       string_agg(contact_value, ', ' ORDER BY contact_value) AS phone_list
FROM contact_methods
WHERE active_flag = 1 AND lower(rtrim(contact_type_id, ' ')) IN ('hmfon', 'wkfon', 'clfon', 'ofon')
GROUP BY person_id
