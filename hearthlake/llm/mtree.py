"""Exact maximum inner product search (MIPS) using M-trees (Ciaccia, Patella and Zezula, VLDB 1997).

The inner product is not a metric, so each vector ``x`` is augmented with one component that brings its norm up to the
maximum norm ``m``. Its distance from a query ``q`` is then ``sqrt(|q|^2 + m^2 - 2 dot(q, x))``, so the nearest
neighbours are the vectors with the highest inner products.

The index is a table of pages, with one balanced tree per shard of vectors. Each page entry holds a vector, the
covering radius of its subtree, and its distance from the page's routing vector. Each (query block, shard) pair is
searched in a task of bounded size, and the per-shard top-k results are merged.
"""

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearthlake.llm.documents import materialize
from hearthlake.llm.tasks import as_arrow_type, ship_package

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
LEAF_ENTRIES = 256
FAN_OUT = 8

# Widen pruning bounds by this fraction of the vector norm to allow for rounding error. Ranking uses only the scores.
_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)


class Page(NamedTuple):
    """An M-tree node. ``targets`` holds vector IDs in a leaf and child page numbers in an internal node."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


@dataclass
class MTree:
    """An M-tree stored as a list of pages, root last. ``n_scored`` counts the inner products computed by searches."""

    pages: list[Page]
    max_length: float
    n_scored: int = 0

    @classmethod
    def load(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_entries: int = LEAF_ENTRIES
    ) -> "MTree":
        """Bulk-load a tree top-down, with all leaves at the same depth."""
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages = []

        def compute_distances(indices: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.linalg.norm(points[indices] - point, axis=1)

        def split(indices: np.ndarray, n_groups: int) -> list[np.ndarray]:
            """Recursively split points into balanced groups by projecting onto the line between two distant pivots."""
            if n_groups == 1:
                return [indices]
            pivot_a = points[
                indices[compute_distances(indices, points[indices[0]]).argmax()]
            ]
            pivot_b = points[indices[compute_distances(indices, pivot_a).argmax()]]
            sorted_indices = indices[
                np.argsort(points[indices] @ (pivot_b - pivot_a), kind="stable")
            ]
            n_left = n_groups // 2
            split_index = len(indices) * n_left // n_groups
            return split(sorted_indices[:split_index], n_left) + split(
                sorted_indices[split_index:], n_groups - n_left
            )

        def add_page(indices: np.ndarray, routing_index: int, capacity: int) -> int:
            if is_leaf := capacity == leaf_entries:
                entries, targets, radii = indices, ids[indices], np.zeros(len(indices))
            else:
                groups = split(indices, math.ceil(len(indices) / (capacity // FAN_OUT)))
                entries = np.array(
                    [
                        group[
                            compute_distances(
                                group, points[group].mean(axis=0)
                            ).argmin()
                        ]
                        for group in groups
                    ]
                )
                targets = np.array(
                    [
                        add_page(*child, capacity // FAN_OUT)
                        for child in zip(groups, entries)
                    ]
                )
                radii = np.array(
                    [
                        compute_distances(group, points[entry]).max()
                        for group, entry in zip(groups, entries)
                    ]
                )
            pages.append(
                Page(
                    is_leaf,
                    targets,
                    vectors[entries],
                    radii,
                    compute_distances(entries, points[routing_index]),
                )
            )
            return len(pages) - 1

        capacity = leaf_entries
        while capacity < len(ids):
            capacity *= FAN_OUT
        add_page(np.arange(len(ids)), 0, capacity)
        return cls(pages, math.sqrt(squared_norms.max()))

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> list[tuple]:
        """Return the top ``k`` (score, id) pairs, visiting pages best-first by their distance lower bound."""
        query_norm = math.hypot(*query.tolist())
        squared_norm_sum = query_norm**2 + self.max_length**2
        may_overflow = (
            query.dtype.kind == "i" and query_norm * self.max_length >= _LONG.max / 2
        )
        top_k, search_radius, queue = [], math.inf, [(0.0, len(self.pages) - 1, 0.0)]
        while queue and queue[0][0] <= search_radius:
            _, page_number, routing_distance = heapq.heappop(queue)
            page = self.pages[page_number]
            # Prune entries using the triangle inequality on stored distances, without reading their vectors.
            (entries,) = (
                np.abs(page.parent_distances - routing_distance) - page.radii
                <= search_radius
            ).nonzero()
            vectors = (
                page.vectors
                if len(entries) == len(page.vectors)
                else page.vectors[entries]
            )
            scores = (
                _clamped_products(vectors, query) if may_overflow else vectors @ query
            )
            self.n_scored += len(entries)
            distances = np.sqrt(np.maximum(squared_norm_sum - 2.0 * scores, 0))
            lower_bounds = distances - page.radii[entries]
            (candidates,) = (lower_bounds <= search_radius).nonzero()
            targets = page.targets[entries[candidates]].tolist()
            if not page.is_leaf:
                for child in zip(
                    lower_bounds[candidates].tolist(),
                    targets,
                    distances[candidates].tolist(),
                ):
                    heapq.heappush(queue, child)
            elif targets:
                top_k += [
                    (-score, vec_id)
                    for score, vec_id in zip(scores[candidates].tolist(), targets)
                    if vec_id != exclude_id
                ]
                top_k = sorted(top_k)[:k]
                if len(top_k) == k and top_k[-1][0] != -_LONG.min:
                    search_radius = math.sqrt(
                        max(squared_norm_sum + 2.0 * top_k[-1][0], 0)
                    ) + _TOLERANCE * math.sqrt(squared_norm_sum)
        return [(-negated_score, vec_id) for negated_score, vec_id in top_k]


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    vectors_per_shard: int = SHARD_VECTORS,
    leaf_entries: int = LEAF_ENTRIES,
) -> DataFrame:
    """Index all valid rows and return the pages, which can be saved as Parquet and searched later.

    A row is invalid if its ID, vector or any component is null, or its squared norm is not finite. Shorter vectors
    are zero-padded. Rows are not deduplicated.
    """
    valid_vectors = materialize(
        _filter_valid_vectors(vectors, id_column, vector_column)
    )
    schema_ddl = (
        "shard int, max_length double, number int, is_leaf boolean, targets array<bigint>, "
        f"vectors {dict(valid_vectors.rows.dtypes)['vector']}, radii array<double>, parent_distances array<double>"
    )
    arrow_schema = pa.schema(as_arrow_type(schema_ddl))

    def index_shard(table: pa.Table) -> pa.Table:
        tree = MTree.load(
            table["id"].to_numpy(), _to_matrix(table["vector"]), leaf_entries
        )
        shard_metadata = {
            "shard": table["shard"][0].as_py(),
            "max_length": tree.max_length,
        }
        pages = [
            page._replace(vectors=page.vectors.ravel())._asdict() for page in tree.pages
        ]
        return pa.Table.from_pylist(
            [{**shard_metadata, "number": i, **page} for i, page in enumerate(pages)],
            arrow_schema,
        )

    ship_package(vectors.sparkSession.sparkContext)
    # Hash the row's position in the materialized table: it is stable and spreads even identical rows across shards.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    shard = F.pmod(
        position_hash, F.lit(math.ceil(valid_vectors.n_rows / vectors_per_shard) or 1)
    ).cast("int")
    return materialize(
        valid_vectors.rows.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(index_shard, schema_ddl)
    ).rows


def top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    queries_per_block: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top matches per valid query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by ascending ID. With ``exclude_self``, vectors with the same ID as the query are excluded. Queries
    are deduplicated by ID, keeping the lexicographically smallest vector. If both sides hold integers, scores are
    exact integers clamped to the signed 64-bit range; otherwise they are doubles.
    """
    if k < 1:
        raise ValueError("k must be positive")
    unique_queries = materialize(
        _filter_valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    is_integral = (
        dict(unique_queries.rows.dtypes)["vector"]
        == dict(index.dtypes)["vectors"]
        == "array<bigint>"
    )
    schema_ddl = (
        f"query_id bigint, vec_id bigint, score {'bigint' if is_integral else 'double'}"
    )
    arrow_schema = pa.schema(as_arrow_type(schema_ddl))

    def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(pages) or not len(query_block):
            return arrow_schema.empty_table()
        tree = _read_tree(pages)
        vectors = _to_matrix(
            query_block["vector"], tree.pages[0].vectors.shape[1]
        ).astype(int if is_integral else float)
        matches = [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for query_id, vector in zip(query_block["id"].to_pylist(), vectors)
            for score, vec_id in tree.search(
                vector, k, query_id if exclude_self else None
            )
        ]
        return pa.Table.from_pylist(matches, arrow_schema)

    ship_package(index.sparkSession.sparkContext)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    n_blocks = math.ceil(unique_queries.n_rows / queries_per_block) or 1
    pages_df = index.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
    blocks_df = unique_queries.rows.selectExpr(
        "*",
        f"pmod(hash(id), {n_blocks}) AS block",
        f"explode(sequence(0, {last_shard})) AS shard",
    )
    matches_df = (
        pages_df.groupBy("shard", "block")
        .cogroup(blocks_df.groupBy("shard", "block"))
        .applyInArrow(search_shard, schema_ddl)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_integral = isinstance(
        df.schema[vector_column].dataType.elementType, IntegralType
    )
    vector = F.col(vector_column).cast(
        "array<bigint>" if is_integral else "array<double>"
    )
    # This also drops vectors with NaN or null components: Spark sorts NaN above infinity, and null makes the sum null.
    return df.select(
        F.col(id_column).cast("bigint").alias("id"), vector.alias("vector")
    ).filter(
        "id IS NOT NULL AND 4 * aggregate(vector, 0D, (total, x) -> total + double(x) * x) < double('inf')"
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the largest dimension)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _read_tree(table: pa.Table) -> MTree:
    table = table.sort_by("number")
    pages = map(Page, *(table[field].to_numpy() for field in Page._fields))
    reshaped_pages = [
        page._replace(vectors=page.vectors.reshape(len(page.targets), -1))
        for page in pages
    ]
    return MTree(reshaped_pages, table["max_length"][0].as_py())


def _clamped_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(_LONG.min, _LONG.max)
        .astype(np.int64)
    )
