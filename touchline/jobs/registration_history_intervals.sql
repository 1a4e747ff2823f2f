SELECT registration_id, member_id, season_id,
       row_number() OVER form AS version_no,
       registration_status, bgc_status,
       last_modified_date AS valid_from,
       lead(last_modified_date) OVER form AS valid_to,
       lead(registration_id) OVER form IS NULL AS is_current
FROM registrations
WHERE member_id IS NOT NULL AND season_id IS NOT NULL
WINDOW form AS (
    PARTITION BY member_id, season_id ORDER BY last_modified_date NULLS FIRST, registration_id
)
