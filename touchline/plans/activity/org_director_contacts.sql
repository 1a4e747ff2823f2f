SELECT r.mapped_object_id AS org_id, p.person_id,
       p.first_name AS od_first_name, p.last_name AS od_last_name,
       c.contact_value AS od_email_address, phones.phone_list AS od_contact_number
FROM person_object_roles r
JOIN persons p ON p.person_id = r.person_id
LEFT JOIN contact_methods c
       ON c.person_id = p.person_id AND lower(rtrim(c.contact_type_id, ' ')) = 'peml'
           AND c.active_flag = 1
LEFT JOIN ${contact_phone_rollup} phones ON phones.person_id = p.person_id
WHERE lower(rtrim(r.role_id, ' ')) = 'od' AND r.deleted_flag = 0
