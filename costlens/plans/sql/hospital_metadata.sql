SELECT * FROM meta
