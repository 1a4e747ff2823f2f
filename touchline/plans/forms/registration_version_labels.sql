SELECT registration_id, member_id, season_id, rn, reg_status_dup_indicator, bgc_status_dup_indicator
FROM ${numbered_versions}
