SELECT * FROM prev
