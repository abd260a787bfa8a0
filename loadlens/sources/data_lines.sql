-- The non-empty lines after each result file's header, with that header.
-- uses: result_lines
SELECT path, body.line_no, head.fields AS header, body.fields
FROM result_lines body JOIN result_lines head USING (path)
WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.fields) > 0
