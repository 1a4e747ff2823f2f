SELECT season_id, program_id, required AS total_reg_required,
       outstanding AS reg_still_outstanding, share AS percent_reg_outstanding
FROM ${required_forms}
WHERE form_kind = 'reg'
