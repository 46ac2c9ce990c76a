"""Point-of-sale transaction risk analytics on Apache Spark.

The package turns till transactions into per-cashier behaviour features,
trains and applies a boosted fraud classifier and an isolation forest,
blends both into a 0-100 risk score with action tiers, and monitors the
scored stream and the scoring service's request log.  Every job is a
DataFrame (or Structured Streaming) plan; only tree growing and forest
scoring run Python inside Spark tasks.

Sub-packages:

* ``sources``   -- table readers, file sinks, live-feed validation, stores
* ``functions`` -- Column expressions: ratios, z-scores, risks, tiers, hashes
* ``operators`` -- DataFrame -> DataFrame building blocks (windows, ranks,
  sampling, evaluation, monitoring aggregates)
* ``models``    -- boosted classifier and isolation forest
* ``plans``     -- end-to-end jobs that read the tables and write results
* ``streaming`` -- the same jobs as checkpointed Structured Streaming queries
"""

__version__ = "0.1.0"
