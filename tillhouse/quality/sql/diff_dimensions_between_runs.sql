WITH compared AS (
    SELECT table_name, key_1, key_2, earlier.id AS old_id, later.id AS new_id,
           [name FOR name IN json_keys(earlier.details)
            IF json_extract(earlier.details, name) <> json_extract(later.details, name)] AS differing
    FROM dimension_members AS earlier
    FULL JOIN dimension_members(staged => staged_with_b_reloaded) AS later USING (table_name, key_1, key_2)
)
SELECT * EXCLUDE (differing),
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
            WHEN len(differing) > 0 THEN 'changed' WHEN old_id <> new_id THEN 'renumbered'
            ELSE 'same' END AS change_type,
       coalesce(array_to_string(list_sort(differing), ','), '') AS changed_columns
FROM compared
