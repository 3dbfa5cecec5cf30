-- Every record of every file as a list of fields. The header is record 0.
WITH written AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', ''), '("([^"]|"")*"?)?[^,\n]*(,|\n|$)') AS tokens
    FROM csv_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM written
), fields AS (
    SELECT file_id, place,
           coalesce(count_if(NOT suffix(token, ',')) OVER earlier, 0) AS line,
           regexp_extract(token, '^("((?:[^"]|"")*)"?)?([^,\n]*?)(,|\r?\n)?$', ['quoted', 'inside', 'plain']) AS part
    FROM tokens
    WINDOW earlier AS (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record,
       list(replace(part.inside, '""', '"') || part.plain ORDER BY place) AS fields
FROM fields
GROUP BY file_id, line
HAVING count(*) > 1 OR max(part.quoted || part.plain) <> ''
