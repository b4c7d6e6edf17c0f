"""roadtoll: road-crash severity analytics on Spark.

The package turns raw crash extracts (accidents, the people and vehicles
involved, a public-holiday calendar and a feed of record corrections) into
cleaned tables, association statistics, lethal-crash classifiers and
time-of-week / casualty clusters.  Everything is expressed with the
DataFrame API so that Catalyst plans the work and it scales out with the
cluster.

Layout:

* ``roadtoll.functions`` - Column expressions and code books.
* ``roadtoll.operators`` - schema-agnostic ``DataFrame -> DataFrame`` operators.
* ``roadtoll.sources``   - table readers and writers.
* ``roadtoll.plans``     - the crash jobs composed from the operators.
* ``roadtoll.streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
