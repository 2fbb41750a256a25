"""spark_tabular: messy listing tables to evaluated predictions, on Spark.

Cleaning, feature encoding, scaling, outliers, PCA and feature selection,
linear and logistic models, and their evaluation, all as DataFrame
operations whose passes over the data run on Spark.
"""

__version__ = "0.1.0"
