SELECT * FROM a000
