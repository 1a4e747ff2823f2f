SELECT registration_id, member_id, season_id, org_name, program_name, first_name, last_name,
       login_user_name, season_activation_status, registration_status, bgc_status, rn
FROM ${forms_with_coaches}
-- The seasons listed when the caller names none.
WHERE season_id IN (
    1025, 1046, 1050, 1051, 1058, 1062, 1069, 1078, 1079, 1083, 1086,
    1095, 1102, 1110, 1112, 1116, 1132, 1136, 1138, 1142, 1148
)
