"""Content-based features: movie embeddings, synopsis TF-IDF vectors, and user profiles in the embedding space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.attributes import words
from tastevote.functions.vectors import dot, elementwise_sql, norm
from tastevote.operators.frames import aggregate, salted_left_join
from tastevote.operators.nearest import nearest_by_terms, nearest_by_vector
from tastevote.settings import RECOMMENDATION_COUNT
from tastevote.workspace import materialize

EMBEDDING_SIZE = 32


def normalize_embeddings(content: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Return each valid embedding as an L2-normalized `vector`. Valid means `size` finite values, not all zero."""
    sized_df = content.filter(f"size(embedding) = {size:d}")
    return _l2_normalize(
        sized_df.selectExpr("movie_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector")
    )


def build_tfidf_vectors(content: DataFrame) -> DataFrame:
    """Encode each synopsis as a sparse, L2-normalized TF-IDF `vector` over its lower-cased `terms`."""
    tokens = content.select("movie_id", F.explode(words("synopsis")).alias("word"))
    term_counts = materialize(
        aggregate(tokens, ["movie_id", "word"], n_uses="count(*)")
    )
    n_documents = term_counts.select("movie_id").distinct().count()
    idf = aggregate(term_counts, ["word"], rarity=f"ln({n_documents} / count(*))")
    entries_sql = "sort_array(collect_list(struct(word, n_uses * rarity AS weight)))"
    documents = aggregate(
        term_counts.join(idf, "word"), ["movie_id"], entries=entries_sql
    )
    return _l2_normalize(
        documents.selectExpr(
            "movie_id", "entries.word AS terms", "entries.weight AS vector"
        )
    )


def build_content_profiles(
    ratings: DataFrame, embeddings: DataFrame, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Build each user's content profile: the L2-normalized sum of the unit embeddings of the movies they liked."""
    likes = ratings.filter("liked = 1").join(embeddings, "movie_id")
    return _l2_normalize(
        aggregate(likes, ["user_id"], vector=elementwise_sql("sum(vector[{i}])", size))
    )


def find_similar_by_embedding(
    content: DataFrame, count: int = RECOMMENDATION_COUNT, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Find each movie's nearest neighbours by cosine similarity of their embeddings, excluding the movie itself."""
    return _find_similar_movies(
        normalize_embeddings(content, size), nearest_by_vector, count
    )


def find_similar_by_synopsis(
    content: DataFrame, count: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Find each movie's nearest neighbours by TF-IDF cosine, among other movies sharing a term with non-zero IDF."""
    return _find_similar_movies(
        build_tfidf_vectors(content), nearest_by_terms, count
    ).filter("similarity > 0")


def with_similarity(
    pairs: DataFrame, profiles: DataFrame, embeddings: DataFrame, spread_by: str
) -> DataFrame:
    """Add the cosine `similarity` of the user's profile and the movie's embedding; null if either is missing.

    `spread_by` is the column used to salt the join, and should vary across a user's rows.
    """
    profiles = profiles.selectExpr("user_id", "vector AS profile")
    joined_df = salted_left_join(pairs, profiles, "user_id", spread_by).join(
        embeddings, "movie_id", "left"
    )
    return joined_df.select(
        *pairs.columns, dot("profile", "vector").alias("similarity")
    )


def _find_similar_movies(
    vectors: DataFrame, find_nearest: Callable[..., DataFrame], count: int
) -> DataFrame:
    vectors = materialize(vectors)
    queries = vectors.selectExpr(
        "* EXCEPT (movie_id)", "movie_id AS query_id", "array(movie_id) AS excluded_ids"
    )
    return find_nearest(queries, vectors, count).selectExpr(
        "query_id AS movie_id",
        "rank",
        "movie_id AS similar_movie_id",
        "score AS similarity",
    )


def _l2_normalize(df: DataFrame) -> DataFrame:
    """Scale `vector` to unit length, dropping rows whose vector is all zeros or has a null, NaN or infinite value."""
    return (
        df.withColumn("length", norm("vector"))
        .filter("length > 0 AND length < double('inf')")
        .withColumn("vector", F.expr("transform(vector, value -> value / length)"))
        .drop("length")
    )
