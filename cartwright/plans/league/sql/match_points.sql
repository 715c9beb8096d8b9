SELECT * EXCLUDE (batch_no) FROM counted_match
