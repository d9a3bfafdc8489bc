SELECT * EXCLUDE (valid_rows, score, last_invalid_at) FROM candidate_verdicts WHERE invalid_rows > 0
