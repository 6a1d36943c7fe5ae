SELECT * FROM recv
