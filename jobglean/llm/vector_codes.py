"""Compress embeddings to one byte per subvector using product quantization in exact integer arithmetic.

The search for the nearest codebook entry (centroid) runs in the Walsh-Hadamard domain. The transform needs only
additions, scales all squared distances by the same integer, and concentrates most of the energy of a smooth difference
in its leading coefficients. Most centroids are therefore pruned after a few coefficients, and the result matches an
exhaustive search.

Vectors are never shuffled. Each k-means iteration scans them once, and each task emits one partial sum per centroid.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.operators.partitioning import NUM_SALTS
from jobglean.sources.folders import new_temp_path, stored

_LONG_LIMIT = 2**63


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, as ``entries[subvector, centroid, dimension]``, and the ``scale`` applied to components."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a digest of all centroids, used to check whether two sets of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet directory. They are required to decode or append to stored codes."""
        components = pa.array([self.entries.ravel()], pa.list_(pa.int64()))
        table = pa.table(
            {
                "shape": [self.entries.shape],
                "components": components,
                "scale": [self.scale],
            }
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by ``save``."""
        (row,) = spark.read.parquet(path).collect()
        return cls(
            np.array(row["components"], np.int64).reshape(row["shape"]), row["scale"]
        )


def walsh_transform(rows: np.ndarray) -> np.ndarray:
    """Return each row's unnormalized Walsh-Hadamard transform in sequency order, zero-padding to a power of two."""
    n_bits = (rows.shape[1] - 1).bit_length()
    coeffs = np.zeros((len(rows), 1 << n_bits), rows.dtype)
    coeffs[:, : rows.shape[1]] = rows
    for _ in range(n_bits):
        even, odd = coeffs[:, ::2], coeffs[:, 1::2]
        coeffs = np.hstack([even + odd, even - odd])
    # The Walsh function with k sign changes is indexed by the bit-reversed Gray code of k.
    return coeffs[
        :, [int(f"{k ^ (k >> 1):0{n_bits}b}"[::-1], 2) for k in range(1 << n_bits)]
    ]


def _overflow_safe_dtype(parts: np.ndarray, entries: np.ndarray) -> type:
    """Return ``np.int64`` if no scaled distance can overflow it, otherwise ``object`` for arbitrary-precision ints."""
    max_abs = max(
        int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0))
    )
    return np.int64 if (4 * parts.shape[-1] * max_abs) ** 2 < _LONG_LIMIT else object


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index and squared distance for each row of ``parts``. Ties go to the lowest index.

    Uses partial distance elimination: the full distance to the centroid closest in the leading coefficients is an upper
    bound, and any other centroid is pruned as soon as its partial distance exceeds that bound.
    """
    dtype = _overflow_safe_dtype(parts, entries)
    coeffs = walsh_transform(parts.astype(dtype))
    centroid_coeffs = walsh_transform(entries.astype(dtype))
    n_coeffs = coeffs.shape[1]
    n_leading = min(max(n_coeffs // 4, 2), n_coeffs)
    leading_dists = sum(
        (coeffs[:, [sequency]] - centroid_coeffs[:, sequency]) ** 2
        for sequency in range(n_leading)
    )
    upper_bound = ((coeffs - centroid_coeffs[leading_dists.argmin(axis=1)]) ** 2).sum(
        axis=1
    )

    rows, candidates = np.nonzero(leading_dists <= upper_bound[:, None])
    dists = leading_dists[rows, candidates]
    for sequency in range(n_leading, n_coeffs):
        dists = (
            dists
            + (
                coeffs[:, sequency].take(rows)
                - centroid_coeffs[:, sequency].take(candidates)
            )
            ** 2
        )
        within_bound = np.flatnonzero(dists <= upper_bound[rows])
        rows = rows[within_bound]
        candidates = candidates[within_bound]
        dists = dists[within_bound]

    # Candidates are still sorted by row and index, and every row retains at least the centroid that set its bound.
    all_rows = np.arange(len(parts))
    min_dists = np.minimum.reduceat(dists, np.searchsorted(rows, all_rows))
    is_nearest = dists == min_dists[rows]
    return (
        candidates[is_nearest][np.searchsorted(rows[is_nearest], all_rows)],
        min_dists // n_coeffs,
    )


def _to_integer_subvectors(
    vectors: pa.Array, n_subvectors: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Scale, floor and zero-pad the vectors, returning an array indexed by ``[subvector, row, dimension]``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > n_subvectors * sub_dim:
        raise ValueError(
            f"The codebooks were fitted to vectors of at most {n_subvectors * sub_dim} components."
        )
    limit = _LONG_LIMIT / 2 / scale
    components = np.floor(
        vectors.flatten().to_numpy().astype(np.float64).clip(-limit, limit) * scale
    )
    padded = np.zeros((len(vectors), n_subvectors * sub_dim), np.int64)
    padded[np.arange(n_subvectors * sub_dim) < lengths[:, None]] = components
    return padded.reshape(len(vectors), n_subvectors, sub_dim).swapaxes(0, 1)


def _is_finite(vector: Column) -> Column:
    """Check that all components are finite. A null vector or component yields null, which filters also drop."""
    return ~F.arrays_overlap(
        vector.cast("array<double>"), F.lit([float("nan"), float("inf"), float("-inf")])
    )


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, replacing each centroid with the floored mean of its assigned subvectors."""
    n_subvectors, _, sub_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.entries.shape, object)
        counts = np.zeros(codebooks.entries.shape[:2], np.int64)
        for batch in batches:
            for i, subvecs in enumerate(
                _to_integer_subvectors(
                    batch["vector"], n_subvectors, sub_dim, codebooks.scale
                )
            ):
                centroids = codebooks.entries[i]
                assignments, _ = nearest_entries(subvecs, centroids)
                batch_sums = np.zeros(
                    centroids.shape, _overflow_safe_dtype(subvecs, centroids)
                )
                np.add.at(batch_sums, assignments, subvecs.astype(batch_sums.dtype))
                sums[i] += batch_sums.astype(object)
                counts[i] += np.bincount(assignments, minlength=len(centroids))
        non_empty = np.nonzero(counts)
        totals = pa.array(sums[non_empty].tolist(), pa.list_(pa.decimal128(38, 0)))
        yield pa.record_batch(
            [*non_empty, counts[non_empty], totals],
            names=["part", "index", "count", "sums"],
        )

    totals = (
        vectors.select("vector")
        .mapInArrow(
            compute_partial_sums,
            "part long, index long, count long, sums array<decimal(38, 0)>",
        )
        .groupBy("part", "index")
        .agg(
            F.sum("count"),
            F.array(*(F.sum(F.col("sums")[dim]) for dim in range(sub_dim))),
        )
    )
    centroids = codebooks.entries.copy()
    for subvector_index, centroid_index, count, sums in totals.collect():
        centroids[subvector_index, centroid_index] = [
            int(total) // count for total in sums
        ]
    return Codebooks(centroids, codebooks.scale)


def fit_codebooks(
    df: DataFrame,
    n_subvectors: int = 16,
    n_centroids: int = 64,
    n_iterations: int = 2,
    scale: int = 256,
    vector_col: str = "embedding",
) -> Codebooks:
    """Fit one codebook for each of ``n_subvectors`` contiguous subvectors, using ``n_iterations`` of k-means.

    Each component x is converted to the integer floor(scale * x), clipped to +/-2**62. Centroids are initialized from
    the rows with the ``n_centroids`` smallest vec_ids, or from all rows if there are fewer. The centroid of an empty
    cluster is left unchanged.

    Vectors that are null or contain a null or non-finite component are excluded. All others, including empty ones, are
    zero-padded to the maximum vector length, rounded up to a multiple of ``n_subvectors``. Rows are not deduplicated.
    Null IDs sort last, and ties on ID are broken by vector. Empty input returns codebooks with no centroids.
    """
    if not (1 <= n_centroids <= 256 and n_subvectors >= 1 and scale >= 1):
        raise ValueError(
            "Codes need at least one part, a positive scale and 1 to 256 entries."
        )
    vectors = df.select("vec_id", F.col(vector_col).alias("vector")).filter(
        _is_finite(F.col("vector"))
    )
    max_dim = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    seed_rows = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").take(n_centroids)

    seeds = pa.array([row["vector"] for row in seed_rows], pa.list_(pa.float64()))
    codebooks = Codebooks(
        _to_integer_subvectors(seeds, n_subvectors, -(-max_dim // n_subvectors), scale),
        scale,
    )
    for _ in range(n_iterations if seed_rows else 0):
        codebooks = _update_centroids(vectors, codebooks)
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add or replace the columns ``code`` (one byte per subvector) and ``error`` (squared reconstruction error).

    Ties between centroids go to the lowest index. An error that overflows a long is null. Rows whose vector is null or
    contains a null or non-finite component are dropped, short vectors are zero-padded, and duplicate rows are
    preserved. Other columns pass through, including nulls, and empty input returns no rows.
    """
    n_subvectors, _, sub_dim = codebooks.entries.shape

    @F.arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        subvecs = _to_integer_subvectors(
            vectors, n_subvectors, sub_dim, codebooks.scale
        )
        indices, dists = zip(*map(nearest_entries, subvecs, codebooks.entries))
        codes = pa.array(
            [code.tobytes() for code in np.stack(indices, axis=1).astype(np.uint8)],
            pa.binary(),
        )
        errors = [
            error if error < _LONG_LIMIT else None
            for error in sum(dist.astype(object) for dist in dists)
        ]
        return pa.StructArray.from_arrays(
            [codes, pa.array(errors, pa.int64())], ["code", "error"]
        )

    return (
        df.filter(_is_finite(F.col(vector_col)))
        .drop("code", "error")
        .select(F.struct("*").alias("row"), encode(vector_col).alias("encoded"))
        .select("row.*", "encoded.*")
    )


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct the padded vector from its code, in the original units. A null code yields null."""
    n_subvectors, _, sub_dim = codebooks.entries.shape

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        indices = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, n_subvectors)
        components = (
            codebooks.entries[np.arange(n_subvectors), indices].ravel()
            / codebooks.scale
        )
        end_offsets = (
            np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False))
            * n_subvectors
            * sub_dim
        )
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), components, mask=codes.is_null()
        )

    return decode(code)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code and error, plus its label's total error to identify poor compression.

    Rows with a null label form a single group.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    join_keys = [
        F.struct("label").alias("group"),
        F.pmod(F.hash("vec_id"), NUM_SALTS).alias("salt"),
    ]
    codes = encode_vectors(embeddings, codebooks).select(
        "vec_id", "code", "error", *join_keys
    )
    codes = stored(codes, new_temp_path(spark, "codes"))
    label_errors = (
        codes.groupBy("group", "salt")
        .agg(F.sum(F.col("error").cast("decimal(28, 0)")).alias("subtotal"))
        .select(
            "group",
            "salt",
            F.sum("subtotal").over(Window.partitionBy("group")).alias("total"),
        )
    )
    return codes.join(label_errors, ["group", "salt"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.col("total").try_cast("long").alias("label_error"),
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


_NEAREST_SQL = """
    SELECT vec_id, label, part, min((distance, entry))[2] AS entry, min(distance) AS distance
    FROM (
        SELECT vec_id, label, part, entry, sum((components.x - book.x) * (components.x - book.x)) AS distance
        FROM components JOIN {book} AS book USING (part, place)
        GROUP BY ALL
    )
    GROUP BY ALL
"""
_MEANS_SQL = (
    """
    SELECT part, entry, place, coalesce(mean, x) AS x
    FROM {book} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN ("""
    + _NEAREST_SQL
    + """) USING (vec_id, part)
        GROUP BY ALL
    ) USING (part, entry, place)
"""
)
VECTOR_CODES_SQL = f"""
    WITH kept AS (
        SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS rank
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    components AS (
        SELECT vec_id, label, rank, place // (len(embedding) // 16) AS part, place,
               floor(256 * embedding[place + 1]::DOUBLE)::BIGINT AS x
        FROM (SELECT *, unnest(range(len(embedding))) AS place FROM kept)
    ),
    seeded AS (SELECT part, rank AS entry, place, x FROM components WHERE rank < 64),
    moved AS ({_MEANS_SQL.format(book="seeded")}),
    fitted AS ({_MEANS_SQL.format(book="moved")})
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
           (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
           (SELECT sha256(string_agg(x, ',' ORDER BY part, entry, place)) FROM fitted) AS codebooks_sha256
    FROM ({_NEAREST_SQL.format(book="fitted")})
    GROUP BY vec_id, label
"""
