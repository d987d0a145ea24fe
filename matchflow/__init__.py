"""matchflow: Spark jobs that turn nested football feeds into flat, queryable tables.

The package is organised by role:

* ``functions``  - Column -> Column helpers (lenient number and time reading,
  Python-literal decoding).
* ``sources``    - readers and writers: landed feeds, staged extracts, CSV,
  warehouse tables.
* ``operators``  - generic DataFrame -> DataFrame reshaping (flatten, explode,
  unpivot, latest-row selection, SQL over aliases).
* ``plans``      - the batch jobs: warehouse tables, history, validation and
  the football analyses.
* ``streaming``  - incremental refresh jobs built on Structured Streaming.

Every job takes its input location as an argument and returns a DataFrame;
nothing is collected to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
