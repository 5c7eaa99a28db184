SELECT * FROM schedules WHERE season BETWEEN 1999 AND 2025
