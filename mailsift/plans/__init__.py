"""End-to-end batch jobs that read input and persist the results."""
