SELECT * FROM ext
