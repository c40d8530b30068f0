"""vitrine — marketplace analytics on Spark.

A seller with several brands sells on three channels (1 video shop, 2 classic marketplace,
3 bazaar). This package lands the channels' raw exports and feeds as typed DataFrames, builds the
daily, regional and product facts, answers the commercial, finance, quality, ranking and regional
questions asked of those facts, and runs the validation, reconciliation and publication jobs that keep
them trustworthy.

Layout:

* ``sources``   – table readers with explicit schemas, export landing and manifests.
* ``functions`` – column expressions: text/number/date typing rules, ratios, hashing, lookups.
* ``operators`` – reusable DataFrame operators: latest-per-key, winning file, diffs, ranking,
  Pareto running share, publication (upsert, patch, window replace, versioned writes).
* ``plans``     – the jobs and queries themselves, one function per question.
* ``streaming`` – Structured Streaming versions of the jobs that follow live feeds.
"""

__version__ = "0.1.0"
