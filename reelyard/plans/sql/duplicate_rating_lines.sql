SELECT src_file, src_line, count(*) AS copies FROM scanned GROUP BY src_file, src_line HAVING count(*) > 1
