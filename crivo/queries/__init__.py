"""Predefined queries for a tax office warehouse. Each takes a Spark session and the folder containing the tables.

The queries apply the generic operators and jobs to the tables named in ``tax_office`` and serve as usage examples.
Any output is written to a new folder under ``spark.checkpoint.dir``; call the job directly to choose the output path.
"""
