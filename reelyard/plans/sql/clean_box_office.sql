SELECT box_office_text, box_office FROM money
