SELECT * FROM rosters WHERE season BETWEEN 1999 AND 2025
