"""Like classifiers: a multilayer perceptron on latent factors and a logistic regression on side features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.attributes import age_decade, normalize_category
from tastevote.operators.dataset import with_genres
from tastevote.operators.factorization import Factors
from tastevote.operators.frames import aggregate
from tastevote.workspace import materialize

# Limit the vocabulary size because MLlib broadcasts one weight per token. About a thousand tokens is typical.
_MAX_TOKENS = 1 << 20


@dataclass(frozen=True)
class LikeClassifier:
    """A fitted MLlib pipeline that predicts a like probability from `features` or categorical `tokens`."""

    model: PipelineModel

    @classmethod
    def fit(cls, stages: Sequence[Estimator], examples: DataFrame) -> LikeClassifier:
        """Fit the pipeline, or fall back to an empty model unless `examples` contains both classes."""
        has_both_classes = examples.selectExpr("min(liked) < max(liked)").first()[0]
        return cls(
            Pipeline(stages=list(stages)).fit(examples)
            if has_both_classes
            else PipelineModel([])
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace `features` or `tokens` with the like `probability`. An empty model predicts 0.5."""
        probability = (
            vector_to_array("probability")[1] if self.model.stages else F.lit(0.5)
        )
        passthrough_cols = examples.drop("features", "tokens").columns
        return self.model.transform(examples).select(
            *passthrough_cols, probability.alias("probability")
        )


def with_factor_features(pairs: DataFrame, factors: Factors) -> DataFrame:
    """Add `features`: the concatenation of the user vector, the movie vector and their element-wise product."""
    concat_sql = "concat(user_vector, movie_vector, zip_with(user_vector, movie_vector, (a, b) -> a * b))"
    return factors.with_vectors(pairs).select(
        *pairs.columns, array_to_vector(F.expr(concat_sql)).alias("features")
    )


def fit_mlp(
    train: DataFrame, factors: Factors, hidden_layers: Sequence[int], iterations: int
) -> LikeClassifier:
    """Train a multilayer perceptron on the output of `with_factor_features`. The factor vectors stay frozen."""
    layers = [3 * factors.settings.rank, *hidden_layers, 2]
    mlp = MultilayerPerceptronClassifier(
        labelCol="liked", layers=layers, maxIter=iterations, seed=factors.settings.seed
    )
    return LikeClassifier.fit([mlp], with_factor_features(train, factors))


def with_traits(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the user's `traits` and the movie's `genres`. Both include 'any', so crossing them keeps the main effects."""
    trait_cols = {
        "gender": normalize_category("gender"),
        "occupation": normalize_category("occupation"),
        "age": age_decade(),
    }
    traits = F.array(
        F.lit("any"),
        *(F.concat(F.lit(f"{name}="), value) for name, value in trait_cols.items()),
    )
    joined_df = with_genres(pairs, movies).join(users, "user_id", "left")
    return joined_df.select(
        *pairs.columns,
        traits.alias("traits"),
        F.expr("concat(array('any'), genres) AS genres"),
    )


def with_trait_features(traits_df: DataFrame) -> DataFrame:
    """Replace `traits` and `genres` with their feature cross, `tokens`."""
    tokens_sql = "flatten(transform(traits, trait -> transform(genres, genre -> concat(genre, ' for ', trait))))"
    return traits_df.withColumn("tokens", F.expr(tokens_sql)).drop("traits", "genres")


def fit_trait_regression(
    traits_df: DataFrame, regularization: float = 0.02, iterations: int = 20
) -> LikeClassifier:
    """Train a logistic regression on trait-genre crosses, first aggregating duplicate examples into weighted rows."""
    weighted_df = materialize(
        aggregate(traits_df, ["traits", "genres", "liked"], weight="count(*)")
    )
    regression = LogisticRegression(
        labelCol="liked",
        weightCol="weight",
        regParam=regularization,
        maxIter=iterations,
    )
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=_MAX_TOKENS
    )
    if (
        with_trait_features(weighted_df)
        .selectExpr("explode(tokens)")
        .distinct()
        .count()
        > _MAX_TOKENS
    ):
        raise ValueError(
            f"There are over {_MAX_TOKENS} combinations of trait and genre; clean up the occupations."
        )
    return LikeClassifier.fit(
        [vectorizer, regression], with_trait_features(weighted_df)
    )
