SELECT * FROM snap
