"""Wine-quality classification on Spark.

The package reads lab deliveries (raw delimited files stored as line tables,
or already-loaded sample tables), repairs untidy headers, builds labelled
feature vectors, trains and stores random-forest classifiers, scores new
samples and reports accuracy, weighted F1 and data-quality profiles.

Everything is expressed with Spark's DataFrame and MLlib APIs so the work is
planned by Catalyst and runs distributed; only models and one-row summaries
ever reach the Spark driver.
"""

__version__ = "0.1.0"
