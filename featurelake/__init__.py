"""featurelake: loan analytics and machine-learning features on Apache Spark.

The package is a set of plain functions over DataFrames:

* ``featurelake.sources``   readers, writers and the layered table store
* ``featurelake.functions`` column expressions (strict date parsing, buckets, metrics)
* ``featurelake.operators`` generic DataFrame -> DataFrame operators
* ``featurelake.plans``     the loan jobs composed from those operators
* ``featurelake.streaming`` Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
