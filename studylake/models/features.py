"""Study design features, encoded as tokens and hashed into a fixed-size vector.

Feature hashing needs no fitted vocabulary, so missing and unseen values need no special handling,
and model size does not grow with the data.
"""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    isnotnull,
    lit,
    log2,
    min_by,
    pmod,
    when,
)

from studylake.storage.store import Tables

FEATURE_COUNT = 8192


@dataclass(frozen=True)
class Predictions:
    """A model's predictions for all rows, and its score on the held-out ``test`` split.

    ``test_score`` is ``None`` if ``metric`` cannot be computed on that split.
    """

    rows: DataFrame
    metric: str
    test_score: float | None


def feature_token(name: str, value: Column | str) -> Column:
    """Build a ``name=value`` token, or just ``name`` if the value is null."""
    return concat_ws("=", lit(name), value)


def log2_bucket(count: Column) -> Column:
    """Bucket a count as ``ceil(log2(count + 1))``. Negative counts return null."""
    return ceil(log2(count + lit(1.0)))


def hash_bucket(value: Column | str) -> Column:
    """Hash a value into one of ``FEATURE_COUNT`` buckets, to bound the size of per-study sets."""
    return pmod(F.hash(value), lit(FEATURE_COUNT)).cast("string")


def with_features(
    df: DataFrame, tokens: Column, num_features: int = FEATURE_COUNT
) -> DataFrame:
    """Add a ``features`` vector of hashed token counts."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    return hashing_tf.transform(df.withColumn("tokens", tokens)).drop("tokens")


def with_study_features(
    studies: DataFrame, study_tokens: list[Column], *token_dfs: DataFrame
) -> DataFrame:
    """Add ``features`` built from ``study_tokens`` and the per-study tokens in ``token_dfs``."""
    joined = studies
    for df in token_dfs:
        joined = joined.join(df, "nct_id", "left")
    token_arrays = (
        coalesce(df.columns[1], array(lit(f"no {df.columns[1]}"))) for df in token_dfs
    )
    tokens = concat(array(*study_tokens), *token_arrays)
    return with_features(joined, tokens).select(*studies.columns, "features")


def eligibility_tokens(tables: Tables) -> DataFrame:
    """Return per-study tokens for eligibility criteria."""
    tokens = array(
        feature_token("sex", "sex"),
        feature_token("healthy", "healthy_volunteers"),
        feature_token("minors", col("min_age_years") < 18),
        feature_token("age limit", isnotnull("max_age_years")),
    )
    return tables["eligibility"].select("nct_id", tokens.alias("eligibility"))


def sponsor_tokens(tables: Tables) -> DataFrame:
    """Return per-study tokens for the lead sponsor, its agency class and the sponsor count."""
    lead_sponsor_id = when(col("role") == "LEAD", col("sponsor_id"))
    tokens = array(
        feature_token("lead", F.min(lead_sponsor_id)),
        feature_token("lead class", min_by("agency_class", lead_sponsor_id)),
        feature_token("sponsors", log2_bucket(F.count("*"))),
    )
    study_sponsors = tables["study_sponsors"].join(tables["sponsors"], "sponsor_id")
    return study_sponsors.groupBy("nct_id").agg(tokens.alias("sponsors"))


def site_tokens(tables: Tables) -> DataFrame:
    """Return per-study tokens for the site count and whether the sites span multiple countries."""
    is_international = F.min("country_id") != F.max("country_id")
    tokens = array(
        feature_token("sites", log2_bucket(F.count("*"))),
        feature_token("abroad", is_international),
    )
    return tables["study_locations"].groupBy("nct_id").agg(tokens.alias("sites"))


def intervention_tokens(tables: Tables) -> DataFrame:
    """Return per-study tokens for intervention types."""
    tokens = collect_set(
        feature_token("intervention", hash_bucket("intervention_type"))
    )
    return tables["interventions"].groupBy("nct_id").agg(tokens.alias("interventions"))


def condition_tokens(tables: Tables) -> DataFrame:
    """Return per-study tokens for conditions."""
    tokens = collect_set(feature_token("condition", hash_bucket("condition_id")))
    return tables["study_conditions"].groupBy("nct_id").agg(tokens.alias("conditions"))
