"""Infer intervention types from names and descriptions, for exports that omit them."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    isnull,
    lit,
    regexp_replace,
    right,
    transform,
    when,
)

from studylake.functions.text import words
from studylake.models.features import Predictions, feature_token, with_features
from studylake.storage.scratch import checkpoint

_FEATURE_COUNT = 2**15
_SMOOTHING = 0.01


def predict_intervention_types(
    interventions: DataFrame, max_types: int = 64
) -> Predictions:
    """Return a ``predicted_type`` per intervention using naive Bayes, which trains in one pass.

    Studies whose ID ends in 0 or 1 are held out entirely, so no study is in both train and test.
    Any text before a colon can be a type, and each type adds 256 KB to the model, so training is
    limited to the ``max_types`` most frequent types. All rows are still scored.
    """
    split = (
        when(isnull("intervention_type"), "score")
        .when(right("nct_id", lit(1)).isin("0", "1"), "test")
        .otherwise("train")
    )
    examples = with_features(
        interventions.withColumn("subset", split), _tokens(), _FEATURE_COUNT
    )
    train_df = examples.filter("subset = 'train'")
    type_counts = train_df.groupBy("intervention_type").count()
    ranked_types = type_counts.orderBy(desc("count"), "intervention_type")
    train_df = train_df.filter(
        col("intervention_type").isin([row[0] for row in ranked_types.take(max_types)])
    )
    indexer = StringIndexer(
        inputCol="intervention_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)

    type_labels = indexer.labels
    if len(type_labels) > 1:
        model = NaiveBayes(smoothing=_SMOOTHING).fit(indexer.transform(train_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=type_labels
        )
        scored = label_decoder.transform(model.transform(examples))
    else:
        fallback_type = lit(type_labels[0] if type_labels else None).cast("string")
        scored = examples.withColumn("predicted_type", fallback_type)
    predictions = checkpoint(
        scored.select(
            "intervention_id", "subset", "intervention_type", "predicted_type"
        )
    )

    is_correct = col("predicted_type") == col("intervention_type")
    accuracy = (
        predictions.filter("subset = 'test'")
        .agg(avg(is_correct.cast("double")))
        .first()[0]
    )
    return Predictions(predictions, "accuracy", accuracy)


def _tokens() -> Column:
    """Build tokens from description words and name suffixes, which indicate the drug class."""

    def tokenize(column: str) -> Column:
        return words(regexp_replace(coalesce(column, lit("")), r"\d+", "0"))

    def suffix_tokens(word: Column) -> Column:
        return array(
            *(feature_token("name", right(word, lit(length))) for length in (4, 5, 6))
        )

    name_tokens = flatten(transform(tokenize("name"), suffix_tokens))
    return concat(name_tokens, array_distinct(tokenize("description")))
