-- The record of every good line, with its place.
SELECT
    file_name,
    line_no,
    numbers[1] AS id,
    fields[2] AS warehouse_block,
    fields[3] AS shipment_mode,
    numbers[4] AS care_calls,
    numbers[5] AS rating,
    numbers[6] AS cost,
    numbers[7] AS prior_purchases,
    fields[8] AS importance,
    fields[9] AS gender,
    numbers[10] AS discount,
    numbers[11] AS weight_g,
    try_cast(numbers[12] AS INT) AS label
FROM {{parsed_export_lines}}
WHERE reason IS NULL
