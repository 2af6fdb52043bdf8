SELECT * FROM scan
