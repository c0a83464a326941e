"""End-to-end jobs and the named jobs over a folder of extracts."""
