SELECT * FROM bdc
