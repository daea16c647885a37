"""tillroll: retail point-of-sale analytics on Apache Spark.

The library reads nested basket records, customer and product exports and a flat
purchase log, prices every basket line, totals orders, scores customers against a
global unit-price baseline and produces the reports a retail data team runs on top
of that. Every transformation is a lazy ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans, prunes and distributes the work.

Subpackages:

* ``functions`` - column expressions (cost parsing, exact money, time parsing, keys)
* ``sources``   - readers and writers for the raw and stored table formats
* ``operators`` - table operators: lines, scoring, pricing, quality, reports
* ``plans``     - end-to-end jobs and the named queries over a folder of tables
* ``streaming`` - continuous versions of the scoring, sales, dedup and upsert jobs
"""

__version__ = "0.1.0"
