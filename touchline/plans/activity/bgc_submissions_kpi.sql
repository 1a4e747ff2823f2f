SELECT season_id, program_id, total AS cumulative_bgc_submissions,
       recent AS new_bgc_submissions_today, share AS percent_new_bgc_submissions
FROM ${form_submissions}
WHERE form_kind = 'bgc'
