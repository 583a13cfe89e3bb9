"""tabflow: tabular feature engineering, model training and model comparison on Spark.

Every operator is a DataFrame function or a ``pyspark.ml`` Estimator/Model pair, so the
work runs distributed: Catalyst plans the relational parts, MLlib trains the models, and
only bounded state (moments, capped vocabularies, coefficients) ever reaches the driver.

Layout:

* ``tabflow.sources``   - reading and writing tables (Parquet, CSV) with declared schemas.
* ``tabflow.functions`` - column expressions: hashing, geography, time, text, numbers.
* ``tabflow.operators`` - relational roll-ups, splits, encoders, text features, models,
  ensembles, metrics and pipeline comparison.
* ``tabflow.plans``     - end-to-end jobs over named tables, each ``(spark, data_dir)``.
* ``tabflow.streaming`` - incremental, restartable ingestion.
"""

__version__ = "0.1.0"
