"""gnssflow: batch and streaming processing of GNSS file archives on Apache Spark.

The library catalogues raw station and product files by type and time span,
matches every station recording to the navigation, clock, orbit and
ionosphere files it needs, runs a positioning solver for every match under
every processing profile, and turns the solver output into a typed position
time series with failure and run statistics.

Modules:

* ``gnssflow.functions`` - column expressions shared by all jobs.
* ``gnssflow.sources``   - readers and writers: raw files, file-format epoch
  readers, the catalog, the archive, profiles and the results table.
* ``gnssflow.operators`` - DataFrame-to-DataFrame operators: classification,
  matching joins, catalog checks, profile handling, the solver runner and
  position analytics.
* ``gnssflow.plans``     - table-level jobs that read a folder of tables and
  return a result DataFrame; each is one documented job.
* ``gnssflow.streaming`` - Structured Streaming forms of ingest, arrival
  monitoring and result loading.
"""

__version__ = "0.1.0"
