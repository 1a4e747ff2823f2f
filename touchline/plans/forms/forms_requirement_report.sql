SELECT last_modified_eastern, coach_youth_org_before, org_name, org_status, program_name,
       season_short_name, activation_date, default_start_date, default_end_date,
       season_activation_status, member_id, first_name, last_name, login_user_name,
       login_verified_flag, last_login_date, include_registration_module,
       automated_registration_reminders, registration_status, active, submitted_eastern,
       acknowledgement_accepted, signed_first_name, signed_last_name, hard_copy_provided,
       include_bgc_module, automated_bgc_reminders, bgc_status, bgc_active, bgc_submitted_eastern,
       bgc_ack_accepted, bgc_ack_first_name, bgc_ack_last_name, migration_status, created_date,
       created_eastern, registration_id, originally_submitted_registration_id,
       originally_submitted_bgc_form_id, org_standard_bgc_program_revision_version,
       org_standard_program_revision_version, include_training_module, automated_training_reminders,
       rn, reg_status_dup_indicator, bgc_status_dup_indicator
FROM ${forms_with_coaches}
