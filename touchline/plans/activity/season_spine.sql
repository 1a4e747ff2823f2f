SELECT league_name, org_id, org_status, org_name, program_id, default_onboarding_status,
       include_bgc_module, automated_bgc_reminders,
       include_registration_module, automated_registration_reminders,
       include_training_module, automated_training_reminders,
       program_name, entry.los_name AS los_name, entry.los_id AS los_id,
       'https://example.org/program/' || url_friendly_name AS cee_link,
       season_id, season_short_name
FROM (SELECT *, unnest(subscriptions) AS entry FROM programs)
JOIN seasons USING (program_id)
WHERE entry.is_active = 1 AND entry.los_id IS NOT NULL AND default_end_date >= '2026-01-12 06:00:00'
