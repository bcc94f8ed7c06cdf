"""Compress vectors to a few bytes with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is scaled to integers and split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its subspace's codebook. Nearest centroids are found by :mod:`~marginbook.llm.kernels.equal_average` search.
The codebooks are trained on all vectors with Lloyd's algorithm. Each task emits only per-centroid partial sums, so the
vectors are never shuffled. All arithmetic uses integers, so results do not depend on the partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import inf, isqrt, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    size,
)

from marginbook.llm.corpus import with_struct_fields
from marginbook.llm.kernels.equal_average import EqualAverageSearch
from marginbook.llm.kernels.texts import unflatten, flatten, build_struct_array
from marginbook.sources.files import Folder

_CODEBOOKS_FILE = "codebooks.json"


@dataclass(frozen=True)
class QuantizationConfig:
    """Code layout and codebook training parameters.

    Attributes:
        parts: Number of equal-length contiguous subvectors per vector. A code has one byte per subvector.
        entries: Number of centroids per codebook, at most 256.
        rounds: Number of Lloyd iterations.
        scale: Fixed-point scale factor. Each component is converted to ``floor(scale * value)``.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self):
        if (
            self.parts < 1
            or not 1 <= self.entries <= 256
            or self.rounds < 0
            or self.scale < 1
        ):
            raise ValueError(
                "parts and scale must be positive, entries 1 to 256 and rounds at least 0"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) indexed by (subspace, centroid, component), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def split(self, vectors: pa.Array) -> np.ndarray:
        """Scale finite vectors to integers indexed by (subspace, vector, component), zero-padding short vectors."""
        num_subspaces, _, subvector_dim = self.entries.shape
        lengths = vectors.value_lengths().to_numpy()
        if lengths.max(initial=0) > num_subspaces * subvector_dim:
            raise ValueError(
                f"the codebooks are for vectors of at most {num_subspaces * subvector_dim} components"
            )
        # Clipping to this limit keeps squared distances and squared differences of sums from overflowing int64.
        limit = (
            isqrt((2**63 - 1) // (subvector_dim * max(subvector_dim, num_subspaces)))
            // 2
            - 1
        ) / self.scale
        components = np.zeros((len(vectors), num_subspaces * subvector_dim), np.int64)
        scaled = np.floor(
            self.scale * np.clip(vectors.flatten().to_numpy(), -limit, limit)
        )
        components[np.arange(num_subspaces * subvector_dim) < lengths[:, None]] = scaled
        return components.reshape(-1, num_subspaces, subvector_dim).transpose(1, 0, 2)

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance per (subspace, vector). Ties go to the lower index."""
        return np.stack(
            [
                search.nearest(points)
                for search, points in zip(self._searches, subvectors)
            ],
            axis=1,
        )

    @cached_property
    def _searches(self) -> list[EqualAverageSearch]:
        return [EqualAverageSearch(codebook) for codebook in self.entries]


def fit_codebooks(
    embeddings: DataFrame, config: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train codebooks on all valid ``(vec_id, embedding)`` rows; see :func:`encode_vectors` for the validity rules.

    Centroids are initialised from the vectors with the lowest ids; null ids sort last, and ties are broken by vector.
    Fewer vectors than centroids give smaller codebooks, and empty input gives empty ones. Each iteration sets a centroid
    to the floored mean of its assigned subvectors, or leaves it unchanged if it has none. Rows are not deduplicated.
    The subvector dimension is derived from the longest vector.
    """
    vectors = embeddings.where(_is_valid_embedding()).select(
        "vec_id", _embedding_as_doubles().alias("vector")
    )
    max_dim = vectors.agg(F.max(size("vector"))).first()[0] or 1
    seeds = (
        vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(config.entries)
        .toArrow()
    )
    empty_codebooks = Codebooks(
        np.zeros((config.parts, 0, -(-max_dim // config.parts)), np.int64), config.scale
    )
    codebooks = Codebooks(
        empty_codebooks.split(seeds["vector"].combine_chunks()), config.scale
    )
    for _ in range(config.rounds):
        partial_sums = vectors.select("vector").mapInArrow(
            partial(_accumulate_centroid_stats, codebooks),
            "cell long, sum long, count long",
        )
        flat_indices, sums, counts = map(
            np.asarray, partial_sums.groupBy("cell").sum("sum", "count").toArrow()
        )
        centroids = codebooks.entries.copy()
        centroids.put(flat_indices, sums // counts)
        codebooks = Codebooks(centroids, config.scale)
    return codebooks


def write_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to a folder that has none yet. Overwriting them would invalidate all existing codes."""
    payload = {
        "shape": codebooks.entries.shape,
        "entries": codebooks.entries.ravel().tolist(),
    }
    Folder(spark, path).write_json(
        _CODEBOOKS_FILE, {"scale": codebooks.scale, **payload}
    )


def read_codebooks(spark: SparkSession, path: str) -> Codebooks | None:
    """Read the codebooks written by :func:`write_codebooks`, or return ``None`` if the folder has none."""
    folder = Folder(spark, path)
    if not folder.exists(_CODEBOOKS_FILE):
        return None
    payload = folder.read_json(_CODEBOOKS_FILE)
    return Codebooks(
        np.array(payload["entries"], np.int64).reshape(payload["shape"]),
        payload["scale"],
    )


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per ``embedding`` subvector) and ``error`` (squared quantisation error in scaled units).

    Rows whose vector is null or has a null, NaN or infinite component are dropped. Empty or short vectors are
    zero-padded, and components that would overflow 64-bit distances are clipped. Existing ``code`` and ``error`` columns
    are replaced, and all others are preserved. Rows are encoded independently, and empty input gives empty output.
    """

    def encode(vectors: pa.Array) -> pa.Array:
        indices, distances = codebooks.assign(codebooks.split(vectors))
        codes = unflatten(
            indices.T.astype(np.uint8).tobytes(),
            np.arange(len(vectors) + 1) * len(indices),
        )
        return build_struct_array(
            code=codes.cast(pa.binary()), error=distances.sum(axis=0)
        )

    # Mark the UDF nondeterministic so that the optimizer does not evaluate it once per struct field.
    encoded = arrow_udf(encode, "code binary, error bigint").asNondeterministic()(
        _embedding_as_doubles()
    )
    return with_struct_fields(embeddings.where(_is_valid_embedding()), encoded)


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, in the original embedding units. A null code gives null."""

    def decode(codes: pa.Array) -> pa.Array:
        num_subspaces, _, subvector_dim = codebooks.entries.shape
        data, offsets = flatten(codes.fill_null(b""))
        components = codebooks.entries[
            np.arange(num_subspaces),
            np.frombuffer(data, np.uint8).reshape(-1, num_subspaces),
        ]
        list_offsets = pa.array(offsets * subvector_dim, pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, components.ravel() / codebooks.scale, mask=codes.is_null()
        )

    return arrow_udf(decode, "array<double>")(code)


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


def _is_valid_embedding() -> Column:
    """Check that all components are finite. A null vector or component gives null, which filters treat as false."""
    return ~arrays_overlap(_embedding_as_doubles(), lit([nan, inf, -inf]))


def _accumulate_centroid_stats(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's sum and count for each component of each assigned centroid, keyed by flat index."""
    sums, counts = np.zeros((2, *codebooks.entries.shape), np.int64)
    for batch in batches:
        subvectors = codebooks.split(batch["vector"])
        for subspace, assignments in enumerate(codebooks.assign(subvectors)[0]):
            np.add.at(sums[subspace], assignments, subvectors[subspace])
            counts[subspace] += np.bincount(assignments, minlength=counts.shape[1])[
                :, None
            ]
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": flat_indices,
            "sum": sums.take(flat_indices),
            "count": counts.take(flat_indices),
        }
    )
