"""Table operators, each a lazy function from DataFrames to a DataFrame.

* ``lines``     - date filter, flattening, enrichment, line pricing, sorted report
* ``scoring``   - order sums and totals, distinct-mean baseline, customer scores
* ``pricing``   - price flags and bands, cost validation, id conflicts, name keys
* ``quality``   - dedup, amendments, filing lags, orphans, unpriced lines, quarantine
* ``reports``   - sales per day, hour, month, customer, city and product; rankings
* ``approx``    - bounded-error distinct counts, quantiles and heavy products
* ``itemsets``  - frequent pairs, pair lift and frequent itemsets
* ``segments``  - customer segments
* ``upsert``    - current-orders merge
* ``generate``  - synthetic data from ``spark.range``
* ``joins``     - size-checked broadcast and hot-key split joins
"""
