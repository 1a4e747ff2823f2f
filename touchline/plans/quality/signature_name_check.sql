WITH cleaned AS (
    SELECT registration_id, person_id,
           lower(trim(coalesce(COLUMNS('^(signed_)?(first|last)_name$'), ''), ' '))
    FROM registrations
    JOIN org_members USING (member_id)
    JOIN persons USING (person_id)
    WHERE acknowledgement_accepted = 1
), differing AS (
    SELECT *,
           signed_first_name || ' ' || signed_last_name AS signature,
           first_name || ' ' || last_name AS full_name,
           list_distinct(string_split(signature || full_name, '')) AS letters
    FROM cleaned
    WHERE signature <> full_name
), alphabets AS (
    -- DuckDB's levenshtein counts bytes, so each letter in use is first given a single byte.
    SELECT *,
           array_to_string(letters, '') AS wide,
           array_to_string([chr(code::INT) FOR code IN generate_series(1, len(letters))], '')
               AS narrow
    FROM differing
)
SELECT registration_id, person_id,
       levenshtein(translate(signature, wide, narrow), translate(full_name, wide, narrow))::INT
           AS edit_distance,
       CASE WHEN '' IN (signed_first_name, signed_last_name) THEN 'incomplete'
            WHEN signed_first_name = last_name AND signed_last_name = first_name THEN 'swapped'
            WHEN edit_distance <= 2 THEN 'near'
            ELSE 'different'
       END AS finding
FROM alphabets
