"""airshed: air-quality market analytics as Spark DataFrame jobs.

The package turns four raw tables (index bulletins, disease-outbreak reports,
vehicle registrations and population projections) into the analyses a
product team needs to size and time an air-purifier launch.  Everything is
expressed with Spark's DataFrame API so that the same code runs on a laptop
and on a cluster.

Layout:

- ``functions``: column expressions (the date rule, category bands, seasons).
- ``sources``: declared schemas, readers and the typed ingest with quarantine.
- ``operators``: reusable DataFrame-to-DataFrame steps (ranking, monthly
  series, growth, correlation, exposure, data-quality checks, upserts).
- ``plans``: the analyses and reports built from the operators, plus jobs
  that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of ingest, rollups and merges.
- ``models``: clustering, forecasting and classification on Spark ML.
"""

__version__ = "0.1.0"
