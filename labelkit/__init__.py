"""labelkit: Spark-native curation, sampling, scoring and evaluation of multi-label image datasets.

Every operator is a function from DataFrames to a DataFrame (or a ``Column`` helper), so a job is one
lazy plan that Catalyst optimises as a whole. Sub-packages:

* ``sources``   - explicit schemas, readers and writers (Parquet, CSV, image folders, score stores)
* ``functions`` - column expressions: label strings, weights, activations, seeded randomness, losses
* ``operators`` - DataFrame operators: vocabulary, curation, sampling, scores, metrics, images, heads
* ``plans``     - whole jobs composed from operators (curation run, prediction run, ensembling, ...)
* ``streaming`` - Structured Streaming jobs over annotation deliveries
"""

__version__ = "0.1.0"
