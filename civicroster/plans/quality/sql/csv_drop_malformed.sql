SELECT file_path, line_no, line_text FROM csv_lines WHERE NOT is_header AND len(fields) = len(names)
