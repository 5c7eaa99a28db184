SELECT * FROM plays WHERE season BETWEEN 1999 AND 2025
