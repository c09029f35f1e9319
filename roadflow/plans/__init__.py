"""End-to-end batch jobs: warehouse loads, the report job, exports and quality checks.

Functions named ``*_job`` take a Spark session and a delivery folder holding the source
tables and return a DataFrame, so each job can be run and inspected on its own.
"""
