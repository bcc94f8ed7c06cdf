"""Column expressions: each turns columns into a column and runs no job."""
