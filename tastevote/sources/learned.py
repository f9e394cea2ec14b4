"""Serialize factor models and classifiers to and from published snapshots."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import PipelineModel

from tastevote.operators.classifiers import LikeClassifier
from tastevote.operators.factorization import Factors, FactorSettings
from tastevote.sources.store import Change, Export, Snapshot


def factor_tables(factors: Factors) -> dict[str, Change]:
    """Return the tables to publish for a factor model."""
    return {"user_factors": factors.users, "movie_factors": factors.movies}


def factor_properties(factors: Factors) -> dict:
    """Return the snapshot properties to publish for a factor model."""
    return {"mean_rating": factors.mean, "factor_settings": asdict(factors.settings)}


def read_factors(snapshot: Snapshot) -> Factors:
    """Load the factor model from a snapshot."""
    settings = FactorSettings(**snapshot.properties["factor_settings"])
    user_factors = snapshot.table("user_factors")
    movie_factors = snapshot.table("movie_factors")
    return Factors(
        user_factors, movie_factors, snapshot.properties["mean_rating"], settings
    )


def classifier_files(classifier: LikeClassifier) -> dict[str, Change]:
    """Return the file export to publish for a classifier."""
    return {"classifier": Export(classifier.model.save)}


def read_classifier(snapshot: Snapshot) -> LikeClassifier:
    """Load the classifier from a snapshot."""
    return LikeClassifier(PipelineModel.load(snapshot.folders("classifier")[0]))
