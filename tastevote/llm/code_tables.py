"""Store quantized vectors with their codebooks, so that later jobs can upsert and reconstruct them.

The `codes` table is keyed and sorted by `vec_id`, and every published version records the codebooks used to encode
it. Rows with a null id or an invalid vector are dropped, duplicate ids keep the row with the lowest reconstruction
error, and extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tastevote.llm.embeddings import is_finite
from tastevote.llm.vector_codes import (
    QuantizerSettings,
    Quantizer,
    compress_vectors,
    decompress_vectors,
    train_quantizer,
)
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.sources.store import Snapshot, Upsert, publish, sized_partition_expr
from tastevote.workspace import materialize, scratch_scope


def store_vectors(
    vectors: DataFrame,
    location: str | None,
    settings: QuantizerSettings = QuantizerSettings(),
) -> Snapshot:
    """Train codebooks on all vectors and publish them with the encoded vectors. Empty input gives an empty table."""
    spark = vectors.sparkSession
    quantizer = train_quantizer(vectors, settings)
    centroids = quantizer.entries
    codebooks = {
        "shape": centroids.shape,
        "components": centroids.ravel().tolist(),
        "scale": quantizer.scale,
    }
    with scratch_scope(spark):
        codes = _encode_vectors(vectors, quantizer)
        upsert = Upsert(
            codes,
            ["vec_id"],
            sized_partition_expr(spark, "vec_id", codes.count()),
            "vec_id",
        )
        return publish(spark, location, {"codes": upsert}, {"codebooks": codebooks})


def load_quantizer(snapshot: Snapshot) -> Quantizer:
    """Load the quantizer that was used to encode the snapshot's vectors."""
    if not (codebooks := snapshot.properties.get("codebooks")):
        raise FileNotFoundError(
            f"No codebooks have been published at {snapshot.location}."
        )
    return Quantizer(
        np.array(codebooks["components"], np.int64).reshape(codebooks["shape"]),
        codebooks["scale"],
    )


def upsert_vectors(snapshot: Snapshot, vectors: DataFrame) -> Snapshot:
    """Encode vectors with the stored codebooks and upsert them by `vec_id`. Only the new codes are written.

    Raises ValueError if the codebooks are empty or a vector has more dimensions than they support.
    """
    quantizer = load_quantizer(snapshot)
    n_subspaces, n_centroids, subspace_dim = quantizer.entries.shape
    if not n_centroids:
        raise ValueError(
            f"The codebooks at {snapshot.location} were learned from no vectors. Store them anew."
        )
    if (
        oversized_row := vectors.filter(is_finite())
        .filter(f"size(embedding) > {n_subspaces * subspace_dim}")
        .select("vec_id")
        .first()
    ):
        raise ValueError(
            f"Vector {oversized_row.vec_id} has more than the {n_subspaces * subspace_dim} components of the codebooks."
        )
    with scratch_scope(snapshot.spark):
        return snapshot.commit(
            {"codes": Upsert(_encode_vectors(vectors, quantizer), ["vec_id"])}
        )


def fetch_vectors(snapshot: Snapshot, ids_df: DataFrame) -> DataFrame:
    """Return the reconstructed `embedding` and its `error` for each stored `vec_id` in `ids_df`.

    Small lookups read only the pages that contain the requested ids.
    """
    return decompress_vectors(
        snapshot.lookup("codes", "vec_id", ids_df), load_quantizer(snapshot)
    )


def _encode_vectors(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Encode vectors and deduplicate by `vec_id`. Only the codes are shuffled, never the vectors."""
    keyed_vectors = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )
    codes = compress_vectors(keyed_vectors, quantizer).drop("embedding")
    return materialize(
        get_top_n_per_group(codes, ["vec_id"], ["error NULLS LAST", "code"], 1).drop(
            "rank"
        )
    )
