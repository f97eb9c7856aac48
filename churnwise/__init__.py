"""churnwise: customer churn analytics for marketplace order data on Apache Spark.

The package turns raw order exports (orders, buyers, order lines, payments and
the product catalog) into point-in-time customer features and churn labels,
profiles the raw data, trains and evaluates MLlib classifiers, explains them
with tree attributions, scores customers in batches or as a stream, and
monitors served features and model quality.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole job; only small statistics and fitted tree structures ever reach the
Spark driver.
"""

from churnwise.config import ChurnConfig, DEFAULT_CONFIG

__all__ = ["ChurnConfig", "DEFAULT_CONFIG"]
