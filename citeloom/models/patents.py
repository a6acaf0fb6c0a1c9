"""Logistic regression for the probability that a paper is cited by a patent."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    isnotnull,
    lit,
    log1p,
    struct,
    zeroifnull,
)

from citeloom.functions.vectors import sparse_vector
from citeloom.operators.ranking import with_sort_position

_CITATION_COUNTS = ("citation_count", "cited_by_count")
_OTHER_COUNTS = ("reference_count", "team_size", "institution_count")
FEATURE_COLUMNS = ("year", "doctype", *_CITATION_COUNTS, *_OTHER_COUNTS)

# L2 regularization strength in units of papers, so its effect shrinks as the training set grows.
_PRIOR_STRENGTH = 10


def predict_probability(papers: DataFrame, training_label: Column) -> DataFrame:
    """Train on papers with a non-null label and add a predicted `probability` to every paper.

    Missing numeric features are imputed with the training mean. Document type is one-hot encoded.
    """

    def select_labelled(df: DataFrame) -> DataFrame:
        return df.withColumn("label", training_label.cast("double")).filter(
            isnotnull("label")
        )

    training = select_labelled(papers)
    numeric_cols = _numeric_features()
    n_train, positive_rate, *means = training.agg(
        count("*"), avg("label"), *map(avg, numeric_cols)
    ).first()
    if positive_rate in (None, 0.0, 1.0):
        return papers.withColumn("probability", lit(positive_rate or 0.0))

    # Wrap the document type in a struct to make the join null-safe.
    doctype_key = struct("doctype").alias("kind")
    doctypes = with_sort_position(training.select(doctype_key).distinct(), ["kind"])
    values = [coalesce(col, lit(mean or 0.0)) for col, mean in zip(numeric_cols, means)]
    # Types unseen in training share the first index after the numeric features, whose weight is 0.
    indices = array(
        *map(lit, range(len(values))), len(values) + zeroifnull("sort_position")
    )
    features = sparse_vector(
        len(values) + doctypes.count() + 1, indices, array(*values, lit(1.0))
    )
    examples = (
        papers.select("*", doctype_key)
        .join(doctypes, "kind", "left")
        .withColumn("features", features)
    )
    model = LogisticRegression(regParam=_PRIOR_STRENGTH / n_train, tol=1e-3).fit(
        select_labelled(examples)
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(examples).select(*papers.columns, probability)


def _numeric_features() -> list[Column]:
    """Return the year and log-scaled counts. A null citation count falls back to the other one."""
    counts = [coalesce(*_CITATION_COUNTS), coalesce(*reversed(_CITATION_COUNTS))]
    counts += map(F.col, _OTHER_COUNTS)
    return [F.col("year"), *map(log1p, counts)]
