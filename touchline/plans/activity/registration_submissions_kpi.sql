SELECT season_id, program_id, total AS cumulative_reg_submissions,
       recent AS new_reg_submissions_today, share AS percent_new_reg_submissions
FROM ${form_submissions}
WHERE form_kind = 'reg'
