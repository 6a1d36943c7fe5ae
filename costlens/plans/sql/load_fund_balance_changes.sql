SELECT * FROM fbc
