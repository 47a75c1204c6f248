"""ETL jobs that move data from CSV exports through topics and report files to the database."""
