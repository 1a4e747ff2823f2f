SELECT registration_id, member_id, season_id, org_name, program_name, first_name, last_name,
       login_user_name, registration_status, created_date, rn
FROM ${forms_with_coaches}
WHERE rn > 2
