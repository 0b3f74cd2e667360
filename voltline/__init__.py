"""voltline: Spark-native pipeline and analytics for electric-vehicle charging sites.

Stages (each a plain DataFrame -> DataFrame function, with I/O at the edges):

* ``sources``   - API fetch on executors, JSON landing and recursive JSON scans,
                  catalog tables and views.
* ``operators`` - reusable operators: nested flattening, dense surrogate keys,
                  latest-record selection, keyed upsert, point-in-polygon and
                  distance joins, snapshot history.
* ``functions`` - column expressions (status, current type, power band, ...)
                  and SQL-callable functions.
* ``plans``     - the jobs: landing, bronze, silver, reports and analytics.
* ``streaming`` - Structured Streaming jobs over check-ins and landed runs.
* ``models``    - Spark ML jobs (check-in outcome, connector power).
"""

__version__ = "0.1.0"
