"""transitlab: clean a wide catalogue of transit candidates and train an L1 logistic classifier on Spark.

The package is a set of composable functions over Spark DataFrames:

* ``sources``   read and write comma-separated text and Parquet;
* ``functions`` column expressions (labels, bounds, hash splits, linear scores);
* ``operators`` table operators: projection, cleaning, profiling, joins, features,
  training and evaluation;
* ``plans``     the end-to-end jobs (cleaning, training, vetting merges, scoring),
  each a function of a session and a data folder;
* ``streaming`` Structured Streaming versions of the cleaning, scoring and vetting jobs.
"""

__version__ = "0.1.0"
