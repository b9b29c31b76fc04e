SELECT * EXCLUDE (read_time)
FROM timed_source_lines
WHERE read_time > (SELECT mark FROM stored_line_mark)
