SELECT file_name, line_no, line_text, reason FROM {parsed_lines} WHERE reason IS NOT NULL
