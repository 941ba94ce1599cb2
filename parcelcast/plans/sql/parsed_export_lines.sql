-- Every line that is neither a header nor empty, with its unquoted fields and the reason to refuse it, if any.
WITH split AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){12}') AS well_shaped,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM shipment_file_lines
    WHERE line_no <> 1 AND line_text <> ''
),
typed AS (
    SELECT
        *,
        [try_cast(split_part(field, '.', 1) AS BIGINT) FOR field IN fields] AS numbers,
        list_bool_and([
            coalesce(regexp_full_match(fields[place], '-?[0-9]{1,18}(\.[0-9]+)?'), true)
            FOR place IN [1, 4, 5, 6, 7, 10, 11, 12]
        ]) AS well_typed
    FROM split
)
SELECT
    *,
    CASE
        WHEN NOT well_shaped THEN 'shape'
        WHEN NOT well_typed THEN 'number'
        WHEN numbers[1] IS NULL THEN 'id'
        WHEN numbers[12] NOT IN (0, 1) THEN 'label'
    END AS reason
FROM typed
