"""gaitlab: activity recognition from phone motion sensors, built on Spark.

The package turns accelerometer and gyroscope recordings into windowed
statistical features, trains and evaluates activity classifiers with Spark ML,
and scores live sensor lines with Structured Streaming. Batch and streaming
jobs share one definition of the features.

Subpackages:

* ``sources``   -- reading and decoding recordings, CSV files and live lines.
* ``functions`` -- column expressions: time buckets, labels, moment aggregates.
* ``operators`` -- DataFrame-to-DataFrame steps: tagging, windows, fusion.
* ``plans``     -- end-to-end batch jobs: features, training, scoring, merging.
* ``streaming`` -- live windows, fusion, scoring and output sinks.
"""

__version__ = "0.1.0"
