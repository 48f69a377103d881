"""End-to-end batch jobs that read delivered files and tables, and write tables and reports."""
