"""End-to-end batch jobs and runs over a folder of tables."""
