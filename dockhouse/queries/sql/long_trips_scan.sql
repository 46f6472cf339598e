SELECT * FROM trips WHERE tripduration > 1000
