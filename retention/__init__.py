"""Customer-retention analytics on Spark.

Validates, profiles and cleans bank customer exports, engineers and ranks
features, segments customers, trains and evaluates churn models, explains and
audits their scores, scores customers in batch or as a stream, and turns the
scoring service's logs into rollups, trends and alerts.

Layout:

* ``sources``   -- reading the raw tables and the shared de-duplication rules.
* ``functions`` -- column expressions and distributed building blocks
  (exact quantiles, prefix sums) used by many operators.
* ``operators`` -- ``DataFrame -> DataFrame`` operators, grouped by area.
* ``plans``     -- end-to-end jobs ``job(spark, root) -> DataFrame`` that read
  the tables under ``root`` and run one report or model step.
* ``streaming`` -- Structured Streaming versions of the log and upload jobs.
"""

__version__ = "0.1.0"
