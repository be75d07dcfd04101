"""End-to-end jobs: loads, reports and the table-folder entry points."""
