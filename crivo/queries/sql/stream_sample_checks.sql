SELECT * EXCLUDE (examples) FROM candidate_verdicts
