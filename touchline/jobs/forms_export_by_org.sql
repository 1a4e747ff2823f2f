SELECT org_id, registration_id, org_name, program_name, first_name, last_name, login_user_name,
       signed_first_name, last_modified_eastern
FROM ${forms_with_coaches}
