SELECT * EXCLUDE (is_footer) FROM staged WHERE NOT is_footer
