SELECT file_name, line_no, reason, line_text
FROM {{parsed_export_lines}}
WHERE reason IS NOT NULL
