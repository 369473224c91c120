SELECT line_no, title, release_year FROM titled
