"""Table-level jobs.

Every job takes a SparkSession and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
(catalog appends, the archive, results) write under a fresh run folder taken
from the session (see ``gnssflow.session``).
"""
