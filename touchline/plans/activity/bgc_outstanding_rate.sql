SELECT season_id, program_id, required AS total_bgc_required,
       outstanding AS bgc_still_outstanding, share AS percent_bgc_outstanding
FROM ${required_forms}
WHERE form_kind = 'bgc'
