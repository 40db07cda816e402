"""tickframe: daily price-bar analytics on Spark.

Raw quote tables become one authoritative daily bar per symbol and day, then
technical, volume and momentum features, forward-return labels, boosted-tree
models, rankings and signal evaluations, all as DataFrame transformations that
Spark plans, partitions and shuffles.

Layout:

* ``functions``  null/division rules and window primitives shared by every formula
* ``sources``    table readers, feed cleaning, payload parsing, versioned tables
* ``operators``  indicators, momentum, labels, preparation, models, evaluation,
                 ranking, reports and commentary text
* ``plans``      end-to-end jobs, each a function of ``(spark, data_dir)``
* ``streaming``  the daily-bars table maintained from a stream of deliveries
"""

__version__ = "0.1.0"
