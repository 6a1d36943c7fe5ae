SELECT * FROM fin
