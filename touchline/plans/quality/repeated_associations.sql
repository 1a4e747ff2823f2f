SELECT season_id, mapped_object_id AS division_id, person_id, upper(rtrim(role_id, ' ')) AS role_id,
       count(*) AS roles, min(person_object_role_id) AS first_role_id
FROM ${associations}
WHERE person_id IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
