SELECT * FROM bs
