"""Column expressions shared by the jobs: splitting, number parsing, IP
numbers, URL dimensions and the ad metrics."""
