WITH forms AS (
    SELECT *,
           if(form_kind = 'reg', org_standard_program_revision_version,
              org_standard_bgc_program_revision_version) AS revision,
           max(revision) OVER (PARTITION BY program_id, form_kind) AS newest_revision
    FROM ${active_forms}
    WHERE program_id IS NOT NULL
)
SELECT registration_id, member_id, season_id, program_id, form_kind, revision, newest_revision
FROM forms
WHERE done AND revision < newest_revision AND member_id IS NOT NULL
  AND registration_id IN (SELECT latest_id FROM ${numbered_versions})
  AND season_id IN (SELECT season_id FROM seasons WHERE default_end_date >= '2026-01-12 06:00:00')
