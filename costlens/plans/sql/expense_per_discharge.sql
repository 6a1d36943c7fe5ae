SELECT * FROM epd
