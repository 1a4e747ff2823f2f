SELECT season_id, program_id, org_id,
       coalesce(total_reg_required, 0) AS total_reg_required,
       coalesce(reg_still_outstanding, 0) AS reg_still_outstanding,
       coalesce(cumulative_reg_submissions, 0) AS cumulative_reg_submissions,
       coalesce(new_reg_submissions_today, 0) AS new_reg_submissions_today,
       coalesce(total_bgc_required, 0) AS total_bgc_required,
       coalesce(bgc_still_outstanding, 0) AS bgc_still_outstanding,
       coalesce(cumulative_bgc_submissions, 0) AS cumulative_bgc_submissions,
       coalesce(new_bgc_submissions_today, 0) AS new_bgc_submissions_today
FROM (SELECT DISTINCT season_id, program_id, org_id FROM ${season_spine})
LEFT JOIN ${registration_outstanding_rate} USING (season_id, program_id)
LEFT JOIN ${registration_submissions_kpi} USING (season_id, program_id)
LEFT JOIN ${bgc_outstanding_rate} USING (season_id, program_id)
LEFT JOIN ${bgc_submissions_kpi} USING (season_id, program_id)
