-- Every sales line as stored.
SELECT line_id, file_name, line_no, value FROM sale_text
