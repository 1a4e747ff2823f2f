WITH reg AS ${registration_outstanding_rate},
     bgc AS ${bgc_outstanding_rate}
SELECT 'Report for (UTC): 01/04/2026 04:59:59 to 01/11/2026 05:00:00' AS report_period,
       spine.*,
       od_first_name, od_last_name, od_email_address, od_contact_number,
       cumulative_associations, new_associations_today, percent_new_associations,
       ((20000 * reg_still_outstanding + total_reg_required) // (2 * total_reg_required) * 0.01)
           ::DECIMAL(10, 2) AS percent_reg_outstanding,
       total_reg_required, reg_still_outstanding,
       cumulative_reg_submissions, new_reg_submissions_today, percent_new_reg_submissions,
       ((20000 * bgc_still_outstanding + total_bgc_required) // (2 * total_bgc_required) * 0.01)
           ::DECIMAL(10, 2) AS percent_bgc_outstanding,
       total_bgc_required, bgc_still_outstanding,
       cumulative_bgc_submissions, new_bgc_submissions_today, percent_new_bgc_submissions,
       cumulative_training_completions, new_training_completions_today,
       percent_new_training_completions,
       coalesce(COLUMNS('_sent_today$'), 0)
FROM ${season_spine} spine
LEFT JOIN ${org_director_contacts} USING (org_id)
LEFT JOIN ${email_activity_pivot} USING (org_id, season_id)
LEFT JOIN ${associations_kpi} USING (season_id)
LEFT JOIN ${training_completions_kpi} USING (season_id)
LEFT JOIN ${registration_submissions_kpi} USING (season_id)
LEFT JOIN ${bgc_submissions_kpi} USING (season_id)
LEFT JOIN (SELECT season_id, total_reg_required FROM reg) USING (season_id)
LEFT JOIN (SELECT season_id, total_bgc_required FROM bgc) USING (season_id)
LEFT JOIN (SELECT season_id, reg_still_outstanding FROM reg WHERE reg_still_outstanding > 0)
    USING (season_id)
LEFT JOIN (SELECT season_id, bgc_still_outstanding FROM bgc WHERE bgc_still_outstanding > 0)
    USING (season_id)
