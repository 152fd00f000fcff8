-- uses: archive_lines
SELECT archive_id, line_no, file_name, reason, line FROM archive_lines WHERE reason IS NOT NULL
