-- Every application file as its header and data lines, each a list of fields. No field spans lines.
WITH split AS (
    SELECT *, list_transform(
        list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n|\r$'), lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: CASE
                WHEN regexp_full_match(field, '"(?:[^"]|"")*"') THEN replace(field[2:-2], '""', '"')
                ELSE field END)) AS lines
    FROM flag_files
)
SELECT file_id, batch_id, data_set, received_at, lines[1] AS header, lines[2:] AS data_lines,
    CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN list_has_all(lines[1], ['uid', 'NAME_CONTRACT_TYPE']) THEN 'ok'
        ELSE 'missing_column' END AS status
FROM split
