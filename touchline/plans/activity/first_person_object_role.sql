SELECT person_object_role_id, member_id, role_id, mapped_object_id,
       row_number() OVER (PARTITION BY member_id ORDER BY person_object_role_id) AS rn
FROM person_object_roles
WHERE deleted_flag = 0
