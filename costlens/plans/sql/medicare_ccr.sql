SELECT * FROM ccr
