"""Consumer credit-risk analytics on Spark.

The package turns raw loan applications and credit histories into one
feature row per applicant, trains and calibrates a boosted-tree default
model, evaluates it, scores requests in batch or as a stream with a
decision, risk tier and top reasons, and watches scored traffic for drift.

Sub-packages:

* ``sources``   -- reading and storing raw tables, parsing JSON requests.
* ``functions`` -- column expressions (feature formulas, policy rules,
  statistical tail functions).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- whole jobs that read a folder of tables and return a
  result DataFrame.
* ``streaming`` -- Structured Streaming jobs over the request feed.
"""

__version__ = "0.1.0"
