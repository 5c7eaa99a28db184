"""Column expressions shared by the jobs. None of them performs I/O or triggers a shuffle."""
