SELECT registration_id, member_id, season_id, org_name, program_name, first_name, last_name,
       login_user_name, bgc_status, last_modified_eastern, rn
FROM ${forms_with_coaches}
WHERE bgc_active = 0 AND last_modified_date >= '2026-01-11 06:00:00'
