SELECT * FROM rexp
