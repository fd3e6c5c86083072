SELECT * EXCLUDE (is_footer) FROM staged WHERE is_footer
