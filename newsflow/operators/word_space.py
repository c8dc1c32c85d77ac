"""PCA of TF-IDF document vectors, for a vocabulary of any size.

Runs the randomised range finder (Halko, Martinsson and Tropp, arXiv:0909.4061) on the sparse document-term matrix.
The solver state is a few values per document and per term, all kept in DataFrames. Explicit centring would make the
matrix dense, so it is applied implicitly through a sentinel term added to every document.

The matrix is persisted once, in tiles of a bounded number of documents, and is never shuffled again. To multiply, each
tile sends per-term partial sums to the vocabulary shards, which aggregate them and return the totals. Each term
therefore costs one shuffled entry per tile, regardless of how many documents contain it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr

from newsflow.arrays import to_list_array, to_matrix, to_list_vectors
from newsflow.functions.text import tokens
from newsflow.operators.groups import (
    Columns,
    Groups,
    map_cogroups,
    build_output_columns,
    grouped,
    output_schema,
)
from newsflow.operators.pca import RangeFinder, compute_sign_flips
from newsflow.operators.sparse import (
    EigensolverConfig,
    chebyshev_roots,
    leading_eigenvectors,
    random_block_sql,
)
from newsflow.runtime import as_files, materialize, task_count
from newsflow.session import get_block_rows
from newsflow.sources.stages import save_bucketed

_NEGLIGIBLE_VARIANCE = 1e-12
_CHEBYSHEV_DEGREE = 3
# Upper bound on the damping cutoff, as a fraction of the smallest requested eigenvalue.
_MAX_CUTOFF = 0.95
_BLOCKS_PER_TILE = 2
_LEAST_TILES = 4
_TILES_PER_SHARD = 2
# Tokens are never empty, so this sentinel cannot collide with a real term.
_CENTRING_WORD = ""
_TILE_SCHEMA = "group_rows bigint, words array<string>, shards array<bigint>, sizes binary, columns binary, values binary"
_SHARD_SUMS_SCHEMA = "cut double, shard bigint, words array<string>, numbers binary"


def tfidf_pca_scores(
    texts: DataFrame,
    keys: Sequence[str],
    n_components: int = 2,
    method: RangeFinder = RangeFinder(),
) -> DataFrame:
    """Return PCA scores ``pc`` and each group's vocabulary size ``dimensions`` for ``texts(keys, news_id, text)``.

    Weights are term frequency times log inverse document frequency. Each document vector is L2-normalised, unless all
    its weights are zero. Scores are centred and sign-aligned as in :func:`newsflow.operators.pca.principal_scores`.
    """
    keys, width = list(keys), n_components + method.oversampling
    texts = as_files(texts.select(*keys, col("news_id").alias("id"), "text"))
    groups = Groups.of(texts, keys, "id")
    matrix, vocab_sizes = _build_tfidf_tiles(texts, groups)
    product_schema = f"id {dict(texts.dtypes)['id']}, cut double, block array<double>"

    def multiply_shifted(state: DataFrame, root: float) -> DataFrame:
        """Multiply the block by the documents' centred Gram matrix and subtract ``root * cut * block``."""
        totals = matrix.totals(
            matrix.meet(
                _assign_tiles(state, groups),
                partial(_multiply_transposed, root=root),
                _SHARD_SUMS_SCHEMA,
            )
        )
        return matrix.meet(totals, _multiply_forward, product_schema).drop("tile")

    def multiply(block: DataFrame) -> DataFrame:
        return multiply_shifted(block.selectExpr("*", "0D AS cut"), 0.0).drop("cut")

    def apply_chebyshev_filter(state: DataFrame) -> DataFrame:
        """Damp eigenvalues below the block's estimates. Uses plain power iteration until all estimates are available."""
        cutoff_sql = f"least(get(values, {width - 1}), {_MAX_CUTOFF}D * get(values, {n_components - 1}))"
        first_root, *remaining_roots = chebyshev_roots(_CHEBYSHEV_DEGREE)
        block_sql = f"coalesce(zip_with(image, block, (product, x) -> product - cut * {first_root}D * x), block) AS block"
        state = state.selectExpr(
            "*", f"if(size(values) = {width}, {cutoff_sql}, 0D) AS cut"
        )
        state = state.selectExpr(*keys, "id", "cut", block_sql)
        for root in remaining_roots:
            state = multiply_shifted(state, root)
        return state

    initial_block = texts.selectExpr(
        *keys, "id", f"{random_block_sql('id', width, method.seed)} AS block"
    )
    solver_config = EigensolverConfig(
        n_components, relative=method.tolerance, negligible=_NEGLIGIBLE_VARIANCE
    )
    eigenpairs = leading_eigenvectors(
        initial_block, groups, multiply, apply_chebyshev_filter, solver_config
    )
    scores_sql = "zip_with(vectors, values, (item, value) -> item * sqrt(value)) AS pc"
    scores = materialize(eigenpairs.selectExpr(*keys, "id AS news_id", scores_sql))
    return groups.attach(
        groups.attach(scores, compute_sign_flips(scores, groups)), vocab_sizes, "left"
    ).selectExpr(
        *keys,
        "news_id",
        "dimensions",
        "zip_with(pc, turns, (x, turn) -> x * turn) AS pc",
    )


class _Tiles(NamedTuple):
    """A tiled matrix stored as a bucketed table, with one row per group and ``tile``."""

    rows: DataFrame
    keys: list[str]
    buckets: int

    @classmethod
    def stored(cls, rows: DataFrame, keys: list[str], n_buckets: int) -> _Tiles:
        return cls(save_bucketed(rows, [*keys, "tile"], n_buckets), keys, n_buckets)

    def meet(
        self,
        other: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], Columns],
        result_schema: str,
    ) -> DataFrame:
        """Cogroup with ``other`` and apply ``kernel`` to each tile that has matching rows. Only ``other`` is shuffled."""
        tile_keys = [*self.keys, "tile"]
        grouped_other = (
            other.toDF(*other.columns)
            .repartition(self.buckets, *tile_keys)
            .groupBy(*tile_keys)
        )
        grouped_tiles = self.rows.toDF(*self.rows.columns).groupBy(*tile_keys)
        return map_cogroups(
            grouped_other,
            grouped_tiles,
            lambda rows, tile: kernel(tile, rows),
            output_schema(self.rows, tile_keys, result_schema),
        )

    def totals(self, partial_sums: DataFrame) -> DataFrame:
        """Replace each tile's ``partial_sums`` with the totals for the same terms across all tiles."""
        schema = output_schema(partial_sums, partial_sums.drop("words").columns)
        return grouped(
            partial_sums,
            [*self.keys, "shard"],
            _sum_shard_messages,
            schema,
            self.buckets,
        )


class _TileEntries(NamedTuple):
    """A tile's sparse entries in row-major COO format. ``rows`` index its ``ids``, and ``columns`` its ``words``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    is_centring: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table) -> _TileEntries:
        sizes, columns = (
            np.frombuffer(tile[name][0].as_buffer(), np.int32)
            for name in ("sizes", "columns")
        )
        is_centring = (
            columns == pc.index(tile["words"][0].values, _CENTRING_WORD).as_py()
        )
        values = np.frombuffer(tile["values"][0].as_buffer())
        return cls(
            np.arange(len(sizes)).repeat(sizes),
            columns.astype(np.intp),
            values,
            is_centring,
        )


def _assign_tiles(rows: DataFrame, groups: Groups) -> DataFrame:
    """Hash each document to a ``tile``, and add its group's tile count ``tiles`` and row count ``group_rows``."""
    rows_per_tile = _BLOCKS_PER_TILE * get_block_rows(rows.sparkSession)
    tile_counts = groups.sizes.selectExpr(
        "*", f"greatest(ceil(group_rows / {rows_per_tile}), {_LEAST_TILES}) AS tiles"
    )
    return groups.attach(rows, tile_counts).selectExpr(
        "*", "pmod(xxhash64(id), tiles) AS tile"
    )


def _build_tfidf_tiles(texts: DataFrame, groups: Groups) -> tuple[_Tiles, DataFrame]:
    """Persist the tiled TF-IDF matrix and return it with each group's vocabulary size ``dimensions``."""
    spark = texts.sparkSession
    keys = groups.keys
    tile_keys = [*groups.keys, "tile"]
    n_buckets = max(
        task_count(spark), groups.rows // (_BLOCKS_PER_TILE * get_block_rows(spark))
    )
    tile_schema = f"ids array<{dict(texts.dtypes)['id']}>, {_TILE_SCHEMA}"
    tokenised = _assign_tiles(texts, groups).withColumn(
        "text", array_join(tokens("text"), " ")
    )
    counts = _Tiles.stored(
        grouped(
            tokenised,
            tile_keys,
            _count_words,
            output_schema(tokenised, tile_keys, tile_schema),
            n_buckets,
        ),
        keys,
        n_buckets,
    )

    doc_frequencies = materialize(
        counts.meet(
            counts.rows.select(*tile_keys), _partial_doc_frequencies, _SHARD_SUMS_SCHEMA
        )
    )
    words = doc_frequencies.selectExpr(*keys, "explode(words) AS word")
    vocab_sizes = materialize(
        words.groupBy(*keys).agg(expr("count(DISTINCT word) - 1 AS dimensions"))
    )
    totals = counts.totals(
        counts.meet(
            counts.totals(doc_frequencies),
            _partial_doc_frequencies_and_weights,
            _SHARD_SUMS_SCHEMA,
        )
    )
    return (
        _Tiles.stored(
            counts.meet(totals, _build_centred_tile, tile_schema), keys, n_buckets
        ),
        vocab_sizes,
    )


def _count_words(texts: pa.Table) -> Columns:
    """Build a tile of term counts. All tiles use the same term order, so identical documents give identical sums."""
    ids = pc.unique(texts["id"]).sort()
    token_lists = pc.split_pattern(texts["text"], " ").combine_chunks()
    flat_tokens = pc.list_flatten(token_lists)
    n_shards = texts["tiles"][0].as_py() // _TILES_PER_SHARD
    vocab = {_CENTRING_WORD, *pc.unique(flat_tokens).to_pylist()}
    shard_ids, words = zip(
        *sorted((zlib.crc32(word.encode()) % n_shards, word) for word in vocab)
    )
    rows = (
        pc.index_in(texts["id"], ids)
        .to_numpy()
        .astype(np.int64)[pc.list_parent_indices(token_lists)]
    )
    flat_indices = (
        rows * len(words) + pc.index_in(flat_tokens, pa.array(words)).to_numpy()
    )
    centring_indices = np.arange(len(ids)) * len(words) + words.index(_CENTRING_WORD)
    flat_indices, counts = np.unique(
        np.append(flat_indices, centring_indices), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(words))
    return build_output_columns(
        texts[:1],
        ids=to_list_array(np.array([len(ids)]), ids),
        words=[words],
        shards=[shard_ids],
        sizes=[np.bincount(rows).astype(np.int32).tobytes()],
        columns=[columns.astype(np.int32).tobytes()],
        values=[counts.astype(np.float64).tobytes()],
    )


def _partial_doc_frequencies(tile: pa.Table, _: pa.Table) -> Columns:
    return _scatter_to_shards(
        tile, np.bincount(_TileEntries.of(tile).columns)[:, None].astype(np.float64)
    )


def _normalised_tfidf_entries(
    tile: pa.Table, doc_frequencies: np.ndarray
) -> _TileEntries:
    """Convert a tile of term counts to L2-normalised TF-IDF weights. The centring term has zero weight."""
    entries = _TileEntries.of(tile)
    weights = (
        entries.values
        * np.log(tile["group_rows"][0].as_py() / doc_frequencies)[entries.columns]
        * ~entries.is_centring
    )
    norms = np.sqrt(np.bincount(entries.rows, weights**2))
    return entries._replace(
        values=weights / np.where(norms > 0, norms, 1)[entries.rows]
    )


def _partial_doc_frequencies_and_weights(tile: pa.Table, answers: pa.Table) -> Columns:
    _, columns, values, _ = _normalised_tfidf_entries(
        tile, _gather_from_shards(tile, answers)[0]
    )
    return _scatter_to_shards(
        tile, np.column_stack([np.bincount(columns), np.bincount(columns, values)])
    )


def _build_centred_tile(tile: pa.Table, answers: pa.Table) -> Columns:
    """Build a TF-IDF tile with centring entries of ``-dot(document, mean)``. The forward product uses 1 instead."""
    doc_frequencies, weight_totals = _gather_from_shards(tile, answers)
    rows, columns, values, is_centring = _normalised_tfidf_entries(
        tile, doc_frequencies
    )
    values[is_centring] = -np.bincount(
        rows, values * (weight_totals / tile["group_rows"][0].as_py())[columns]
    )
    return build_output_columns(tile, values=[values.tobytes()])


def _multiply_transposed(tile: pa.Table, state: pa.Table, root: float) -> Columns:
    """Emit the tile's per-term partial sums. Any shift for its forward product uses a unique negative shard id."""
    (rows, columns, values, _), ids, cutoff = (
        _TileEntries.of(tile),
        tile["ids"][0].values,
        state["cut"][0].as_py(),
    )
    positions = pc.index_in(state["id"], ids).to_numpy()
    vectors = np.stack(
        [
            np.bincount(positions, vector, len(ids))
            for vector in to_matrix(state["block"]).T
        ]
    )
    partial_sums = _scatter_to_shards(
        tile,
        np.column_stack(
            [np.bincount(columns, values * vector.take(rows)) for vector in vectors]
        ),
        cutoff,
    )
    if not cutoff * root:
        return partial_sums
    messages = pa.table(partial_sums)
    shift_message = build_output_columns(
        messages[:1],
        shard=[-1 - tile["tile"][0].as_py()],
        numbers=[(-cutoff * root * vectors).tobytes()],
    )
    return build_output_columns(pa.concat_tables([messages, pa.table(shift_message)]))


def _multiply_forward(tile: pa.Table, answers: pa.Table) -> Columns:
    (rows, columns, values, is_centring), ids = (
        _TileEntries.of(tile),
        tile["ids"][0].values,
    )
    values = np.where(is_centring, 1, values)
    product = np.stack(
        [
            np.bincount(rows, values * vector.take(columns))
            for vector in _gather_from_shards(tile, answers)
        ]
    )
    for shift in answers.filter(pc.field("shard") < 0)["numbers"]:
        product += np.frombuffer(shift.as_py()).reshape(product.shape)
    metadata = answers.drop_columns("numbers").take(np.zeros(len(ids), np.intp))
    return build_output_columns(metadata, id=ids, block=to_list_vectors(product.T))


def _scatter_to_shards(
    tile: pa.Table, partial_sums: np.ndarray, cutoff: float = 0.0
) -> Columns:
    """Split ``partial_sums``, which has one row per term in the tile, into one message per shard."""
    shard_ids, offsets, sizes = np.unique(
        tile["shards"][0].values, return_index=True, return_counts=True
    )
    key_columns = tile.select(range(tile.column_names.index("tile") + 1)).take(
        np.zeros(len(shard_ids), np.intp)
    )
    words = to_list_array(sizes, tile["words"][0].values)
    payloads = [chunk.tobytes() for chunk in np.split(partial_sums, offsets[1:])]
    return build_output_columns(
        key_columns,
        cut=np.full(len(shard_ids), cutoff),
        shard=shard_ids,
        words=words,
        numbers=payloads,
    )


def _sum_shard_messages(messages: pa.Table) -> Columns:
    if messages["shard"][0].as_py() < 0:
        return build_output_columns(messages)
    messages = messages.sort_by("tile")
    word_ids = (
        pc.list_flatten(messages["words"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.column_stack(
        [
            np.bincount(word_ids, vector)
            for vector in _concat_messages(messages, len(word_ids))
        ]
    )
    word_ids_by_tile = np.split(
        word_ids, pc.list_value_length(messages["words"]).to_numpy().cumsum()[:-1]
    )
    return build_output_columns(
        messages,
        numbers=[totals[tile_word_ids].tobytes() for tile_word_ids in word_ids_by_tile],
    )


def _gather_from_shards(tile: pa.Table, answers: pa.Table) -> np.ndarray:
    """Return the totals for the tile's terms, with one row per column of the partial sums."""
    return _concat_messages(
        answers.filter(pc.field("shard") >= 0).sort_by("shard"), len(tile["words"][0])
    )


def _concat_messages(messages: pa.Table, n_words: int) -> np.ndarray:
    return np.ascontiguousarray(
        np.frombuffer(b"".join(messages["numbers"].to_pylist())).reshape(n_words, -1).T
    )
