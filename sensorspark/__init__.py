"""sensorspark: Spark jobs for classifying ordered sensor and signal data.

The package turns wearable-sensor feature tables, raw 50 Hz readings, ECG
records, earlier model outputs and training logs into clean tables,
features, splits, model scores and corrected predictions.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions; the
few places that need numpy run inside Arrow-batched tasks that Spark
partitions and shuffles.

Layout
------
``sources``    explicit-schema readers, ingest/validation jobs and writers
``functions``  column expressions: seeded hashes, label maps, softmax
``operators``  relational building blocks: ranks, context windows, runs,
               splits, neighbours, resampling, signals, sensor features
``models``     learners that train on distributed tables
``plans``      end-to-end queries taking ``(spark, root)``
``streaming``  Structured Streaming jobs over raw readings
"""

__version__ = "0.1.0"
