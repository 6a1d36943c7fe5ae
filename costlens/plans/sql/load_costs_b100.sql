SELECT * FROM b100
