SELECT registration_id, member_id, season_id, org_name, program_name, first_name, last_name,
       login_user_name, rn, reg_status_dup_indicator, bgc_status_dup_indicator
FROM ${forms_with_coaches}
WHERE 'OLD_ACTIVE_ANOMALY' IN (reg_status_dup_indicator, bgc_status_dup_indicator)
