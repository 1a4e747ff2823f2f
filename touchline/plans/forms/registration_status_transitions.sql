WITH steps AS (
    SELECT older.member_id, older, newer
    FROM ${numbered_versions} older
    JOIN ${numbered_versions} newer
      ON newer.member_id = older.member_id AND newer.season_id = older.season_id
     AND newer.rn = older.rn - 1
)
SELECT form_kind,
       upper(rtrim(was, ' ')) AS from_status,
       upper(rtrim(became, ' ')) AS to_status,
       count(*) AS transitions,
       count(DISTINCT member_id) AS members
FROM (
    SELECT member_id, 'reg' AS form_kind,
           older.registration_status AS was, newer.registration_status AS became
    FROM steps
    UNION ALL
    SELECT member_id, 'bgc', older.bgc_status, newer.bgc_status FROM steps
)
GROUP BY ALL
