SELECT * EXCLUDE (visit_no) FROM ${visits}
