SELECT lower(rtrim(program_name, ' ')) AS program_name,
       lower(rtrim(season_short_name, ' ')) AS season_short_name,
       lower(rtrim(org_name, ' ')) AS org_name,
       count(*) AS form_count
FROM ${forms_with_coaches}
GROUP BY 1, 2, 3
