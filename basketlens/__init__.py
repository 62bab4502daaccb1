"""basketlens: retail order-line analytics and shopper segmentation on Spark.

Layout:

* ``sources``    - reading the order, product and delivery tables; CSV feed parsing.
* ``functions``  - reusable column expressions (dates, line classes, CSV fields, rounding)
  and small distributed statistics helpers (exact quantiles, histograms).
* ``operators``  - DataFrame -> DataFrame building blocks: enrichment, consumer
  features, profiling, reports, preprocessing, clustering, segment profiles.
* ``plans``      - end-to-end jobs of (spark, data_dir) that read the tables and
  return a DataFrame; the training / scoring runs live here too.
* ``streaming``  - Structured Streaming ingestion and incrementally maintained tables.
"""

__version__ = "0.1.0"
