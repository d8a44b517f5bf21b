"""Classify products into departments based on their text."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadbay.operators.products import product_departments
from loadbay.plans.models.inputs import is_held_out, titled_products, vectorize
from loadbay.runtime import materialize
from loadbay.sources.datasets import read_dataset

# Number of model weights per department. The terms that distinguish departments are frequent,
# so hash collisions with rare terms have little effect on them.
_NUM_FEATURES = 1 << 14


def classify_departments(results: DataFrame) -> DataFrame:
    """Return the listed ``department``, if any, and the ``predicted`` one for each product with a title.

    A logistic regression is trained on the text of the products that are not ``held_out``.
    """
    departments = product_departments(results).drop("n_searches")
    products = vectorize(
        materialize(titled_products(results).join(departments, "asin")), _NUM_FEATURES
    )
    products = products.withColumn("held_out", is_held_out(col("asin")))
    training = products.filter("department IS NOT NULL AND NOT held_out")

    indexer = StringIndexer(inputCol="department", outputCol="label").fit(training)
    if len(indexer.labels) > 1:
        regression = LogisticRegression(
            regParam=2e-4, standardization=False, maxIter=10
        )
        model = regression.fit(indexer.transform(training))
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        products = label_converter.transform(model.transform(products))
    else:
        fallback_label = next(iter(indexer.labels), None)
        products = products.withColumn("predicted", lit(fallback_label).cast("string"))
    return products.select("asin", "department", "held_out", "predicted")


def department_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for each product in ``data_dir`` that has a title."""
    return classify_departments(read_dataset(spark, data_dir, "search_results"))
