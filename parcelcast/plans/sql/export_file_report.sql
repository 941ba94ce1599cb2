SELECT
    file_name,
    count(*) AS lines,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'header') AS bad_header,
    count(*) FILTER (reason = 'shape') AS bad_shape,
    count(*) FILTER (reason = 'number') AS bad_number,
    count(*) FILTER (reason = 'id') AS bad_id,
    count(*) FILTER (reason = 'label') AS bad_label
FROM {{parsed_export_lines}}
GROUP BY file_name
