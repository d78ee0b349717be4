"""shelfcast: sales-ledger cleaning, best-seller ranking and Monday demand forecasting on Spark.

The package is a set of pure ``DataFrame -> DataFrame`` transformations, grouped as

* ``functions``  - column expressions (date parsing, product-code extraction, missing tokens);
* ``sources``    - readers and writers for ledgers, SKU tables, requests and forecast files;
* ``operators``  - relational building blocks (cleaning, ranking, features, models, forecast);
* ``plans``      - end-to-end jobs that read a folder of tables and compose the operators;
* ``streaming``  - Structured Streaming versions of the jobs that must stay current.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
