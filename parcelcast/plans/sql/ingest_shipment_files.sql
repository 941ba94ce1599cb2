SELECT DISTINCT * EXCLUDE (file_name, line_no)
FROM {{export_records}}
