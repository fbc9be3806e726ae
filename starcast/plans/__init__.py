"""End-to-end jobs that turn input files into prediction files and maintain stored tables."""
