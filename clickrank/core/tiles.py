"""Tiled top-k search that never shuffles query-article pairs.

The caller assigns each query and article a blocking key, `cell` (such as a time range, topic or word), so
that a query is compared only with the articles in its cell. Each cell is split into tiles of bounded size by
partitioning its queries into bands and its articles into blocks. A task scores one band against one block and
emits a short candidate list per query. Larger cells produce more tiles rather than larger ones.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, StructType

from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.scratch import materialize_with_metrics
from clickrank.session import get_parallelism

Kernel = Callable[..., pa.Table]

_TILE_KEY_EXPRS = ("cell", "_last_tile - _band * _blocks - _block AS _tile")

# Target number of tiles per core to keep all cores busy, and the maximum number of splits per band to reach it.
_TILES_PER_CORE = 2
_MAX_BAND_PIECES = 16

# Approximate maximum number of cells per window partition when assigning tile ids.
_CELL_NUMBERING_BATCH_SIZE = 100_000

# Approximate output size of a replication task, in tiles.
_TILES_PER_REPLICATION_TASK = 4
# Large fact rows are first replicated once per batch of this many target tiles.
_TILES_PER_BATCH = 64


@dataclass(frozen=True)
class TileSize:
    """The query and article capacity of a tile. `load` is a SQL expression for the weight of a row."""

    queries: int
    articles: int
    load: str = "1"


def _cell_sizes(queries: DataFrame, articles: DataFrame, size: TileSize) -> DataFrame:
    """Compute the size of each cell that has both queries and articles.

    The result has the fractional band count (`full_bands`), block count (`_blocks`) and block fill ratio (`fill`).
    """
    row_loads_df = queries.selectExpr(
        "cell", f"{size.load} AS asked", "0 AS offered"
    ).union(articles.selectExpr("cell", "0", size.load))
    cell_loads_df = (
        row_loads_df.groupBy("cell")
        .sum("asked", "offered")
        .toDF("cell", "asked", "offered")
    )
    return cell_loads_df.filter("asked > 0 AND offered > 0").selectExpr(
        "cell",
        f"asked / {size.queries} AS full_bands",
        f"ceil(offered / {size.articles}) AS _blocks",
        f"offered / {size.articles} / _blocks AS fill",
    )


@dataclass(frozen=True)
class _Grid:
    """Tile layout. `cells` holds each cell's `_bands` and `_blocks` counts and its `_last_tile` id."""

    cells: DataFrame
    tasks: int
    most_bands: int
    most_blocks: int

    @classmethod
    def over(cls, cell_sizes_df: DataFrame) -> "_Grid":
        spark = cell_sizes_df.sparkSession
        tile_count_exprs = (
            f"sum(ceil(full_bands * {num_splits}) * _blocks)"
            for num_splits in range(_MAX_BAND_PIECES + 1)
        )
        sizes_df, metrics = materialize_with_metrics(
            cell_sizes_df,
            cells="count(*)",
            most_full_bands="ifnull(max(full_bands), 0)",
            most_blocks="ifnull(max(_blocks), 0)",
            work="ifnull(sum(full_bands * _blocks * fill) / max(fill), 1)",
            tiles_by_pieces=f"array({', '.join(tile_count_exprs)})",
        )
        target_tile_count = _TILES_PER_CORE * spark.sparkContext.defaultParallelism
        num_splits = min(
            math.ceil(target_tile_count / metrics["work"]), _MAX_BAND_PIECES
        )
        # Use one task per tile, unless most tiles are nearly empty.
        num_tasks = min(
            metrics["tiles_by_pieces"][num_splits] or 0,
            4 * max(get_parallelism(spark), math.ceil(metrics["work"])),
        )

        cell_window = f"PARTITION BY pmod(hash(cell), {metrics['cells'] // _CELL_NUMBERING_BATCH_SIZE + 1}) ORDER BY cell"
        cells_df = sizes_df.selectExpr(
            "cell", f"ceil(full_bands * {num_splits}) AS _bands", "_blocks"
        )
        cells_df = cells_df.selectExpr(
            "*", f"sum(_bands * _blocks) OVER ({cell_window}) AS _last_tile"
        )
        return cls(
            cells_df,
            max(num_tasks, 2),
            math.ceil(metrics["most_full_bands"] * num_splits),
            metrics["most_blocks"],
        )

    @property
    def copiers(self) -> int:
        """The number of replication tasks. Spark would underestimate it from their small input size."""
        return max(
            get_parallelism(self.cells.sparkSession),
            self.tasks // _TILES_PER_REPLICATION_TASK,
        )

    def share_out(
        self, df: DataFrame, replication_factor: int, *keys: str
    ) -> DataFrame:
        """Repartition rows ahead of a high fan-out replication, regardless of their current size."""
        has_many_tiles = (
            self.tasks
            > _MAX_BAND_PIECES * df.sparkSession.sparkContext.defaultParallelism
        )
        should_repartition = replication_factor > (
            _TILES_PER_REPLICATION_TASK if has_many_tiles else _MAX_BAND_PIECES
        )
        return df.repartition(self.copiers, *keys) if should_repartition else df

    def to_all_blocks(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every tile of its `_band`."""
        partitioned_df = self.share_out(df, self.most_blocks, "cell", "_band")
        return partitioned_df.selectExpr(
            "*", "explode(sequence(0L, _blocks - 1)) AS _block"
        )

    def to_all_bands(self, articles: DataFrame) -> DataFrame:
        """Replicate each article to every tile of its `_block`."""
        partitioned_df = self.share_out(articles, self.most_bands, "cell", "news_id")
        return partitioned_df.selectExpr(
            "*", "explode(sequence(0L, _bands - 1)) AS _band"
        )


class Tiling:
    """Queries and articles partitioned into tiles. Both inputs are read twice, so they should be cheap to scan.

    Args:
        queries: rows with a `cell` column.
        articles: rows with a `cell` column and a `news_id` that is unique within the cell.
        query_key: columns that identify a query. Rows with the same key are assigned to the same band.
    """

    def __init__(
        self,
        queries: DataFrame,
        articles: DataFrame,
        query_key: Sequence[str],
        size: TileSize,
    ):
        self._grid = _Grid.over(_cell_sizes(queries, articles, size))
        band_expr = f"pmod(xxhash64({', '.join(query_key)}), _bands)"
        block_expr = "pmod(xxhash64(news_id), _blocks)"
        self._queries = lookup_join(queries, self._grid.cells, "cell").selectExpr(
            "*", f"{band_expr} AS _band"
        )
        self._articles = lookup_join(articles, self._grid.cells, "cell").selectExpr(
            "*", f"{block_expr} AS _block"
        )
        self._query_columns = _payload_columns(queries)
        self._article_columns = _payload_columns(articles)

    def facts_about_queries(self, fact_df: DataFrame, join_key: str) -> DataFrame:
        """Route each fact row to the tiles with a query matching its `join_key`, and its `cell` if it has one."""
        band_keys_df = self._queries.selectExpr(
            "cell", "_last_tile", "_band", "_blocks", join_key
        ).distinct()
        band_keys_df = self._grid.share_out(
            band_keys_df, self._grid.most_bands, "cell", "_band"
        )
        matched_df = lookup_join(
            band_keys_df,
            fact_df,
            [name for name in ("cell", join_key) if name in fact_df.columns],
        )
        return self._grid.to_all_blocks(matched_df).selectExpr(
            *_TILE_KEY_EXPRS, *_payload_columns(fact_df)
        )

    def bulky_facts(self, fact_df: DataFrame, join_key: str) -> DataFrame:
        """Like `facts_about_queries`, but for large fact rows that have no `cell` and may fan out to many tiles.

        The join emits only one row per fact and batch of target tiles. These rows are repartitioned before
        being exploded to one row per tile.
        """
        band_keys_df = self._queries.selectExpr(
            "cell", "_last_tile", "_band", "_blocks", join_key
        ).distinct()
        tile_keys_df = band_keys_df.selectExpr(
            "*", "explode(sequence(0L, _blocks - 1)) AS _block"
        ).selectExpr(*_TILE_KEY_EXPRS, join_key)
        batch_expr = f"row_number() OVER (PARTITION BY {join_key} ORDER BY cell, _tile) div {_TILES_PER_BATCH} AS _parcel"
        batches = tile_keys_df.selectExpr("*", batch_expr).groupBy(join_key, "_parcel")
        batches = lookup_join(
            batches.agg(expr("collect_list(struct(cell, _tile)) AS _addresses")),
            fact_df,
            join_key,
        )
        return batches.repartition(self._grid.copiers, join_key, "_parcel").selectExpr(
            "inline(_addresses)", *fact_df.columns
        )

    def facts_about_pairs(self, fact_df: DataFrame, join_key: str) -> DataFrame:
        """Route each fact row to the tiles that contain both its article and a query matching its `join_key`.

        Facts are joined to articles on all the columns they have in common.
        """
        article_keys = [
            name for name in self._article_columns if name in fact_df.columns
        ]
        band_keys_df = self._queries.selectExpr(
            "cell", "_last_tile", "_band", "_blocks", join_key
        ).distinct()
        block_facts_df = lookup_join(
            fact_df,
            self._articles.selectExpr("cell", "_block", *article_keys),
            article_keys,
        )
        return lookup_join(block_facts_df, band_keys_df, ["cell", join_key]).selectExpr(
            *_TILE_KEY_EXPRS, *fact_df.columns
        )

    def apply(
        self, kernel: Kernel, schema: StructType, *fact_dfs: DataFrame
    ) -> DataFrame:
        """Call `kernel(queries, articles, *facts)` per tile, passing Arrow tables with the articles sorted by id."""
        input_dfs = [
            self._grid.to_all_blocks(self._queries).selectExpr(
                *_TILE_KEY_EXPRS, *self._query_columns
            ),
            self._grid.to_all_bands(self._articles).selectExpr(
                *_TILE_KEY_EXPRS, *self._article_columns
            ),
            *fact_dfs,
        ]
        cols_per_input = [_payload_columns(df) for df in input_dfs]
        combined_df = union_by_name(
            df.selectExpr("*", f"{index} AS _side")
            for index, df in enumerate(input_dfs)
        )
        # Spark converts a long run of null arrays to Arrow in quadratic time, but empty arrays in linear time.
        array_cols = [
            field.name
            for field in combined_df.schema
            if isinstance(field.dataType, ArrayType)
        ]
        combined_df = combined_df.withColumns(
            {name: expr(f"ifnull({name}, array())") for name in array_cols}
        )

        def process_tile(tile: pa.Table) -> pa.Table:
            queries, articles, *facts = (
                tile.select(cols).filter(pc.equal(tile["_side"], index))
                for index, cols in enumerate(cols_per_input)
            )
            if not queries.num_rows or not articles.num_rows:
                return pa.table({})
            return kernel(queries, articles.sort_by("news_id"), *facts)

        # Tiles are few and expensive, so assign them round-robin rather than hashing or coalescing by size.
        num_tasks = self._grid.tasks
        partitioned_df = combined_df.selectExpr(
            "*", f"int(_tile % {num_tasks}) AS _task"
        ).repartitionById(num_tasks, "_task")
        return partitioned_df.groupBy("_task", "_tile", "cell").applyInArrow(
            process_tile, schema
        )

    def candidates(
        self,
        kernel: Kernel,
        keys: Sequence[str],
        *fact_dfs: DataFrame,
        lists=("picks",),
    ) -> DataFrame:
        """Apply a kernel that returns `keys` and ranked `lists`, producing one row per query and tile."""
        column_types = {
            field.name: field.dataType
            for df in (*fact_dfs, self._queries)
            for field in df.schema
        }
        candidate_type = (
            StructType()
            .add("news_id", self._articles.schema["news_id"].dataType)
            .add("score", DoubleType())
        )
        schema = StructType()
        for name in (*keys, *lists):
            schema.add(
                name, column_types[name] if name in keys else ArrayType(candidate_type)
            )
        return self.apply(kernel, schema, *fact_dfs)

    def best(
        self,
        kernel: Kernel,
        keys: Sequence[str],
        k: int,
        *fact_dfs: DataFrame,
        lists=("picks",),
    ) -> DataFrame:
        """Compute `candidates` and merge them into one row per query. Each query must belong to a single cell."""
        candidates_df = self.candidates(kernel, keys, *fact_dfs, lists=lists)
        return (
            merge_top_k(candidates_df, k, lists)
            if self._grid.most_blocks > 1
            else candidates_df
        )


def _payload_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("cell", "_tile")]


def merge_top_k(
    candidates_df: DataFrame, k: int, lists: Sequence[str] = ("picks",)
) -> DataFrame:
    """Merge each query's per-tile lists into its top `k`, ordered by score descending, then by id ascending."""

    def build_merge_expr(name: str) -> Column:
        sortable_expr = f"transform(flatten(collect_list({name})), pick -> struct(-pick.score, pick AS pick))"
        return expr(f"slice(sort_array({sortable_expr}), 1, {k}).pick AS {name}")

    return candidates_df.groupBy(
        *(name for name in candidates_df.columns if name not in lists)
    ).agg(*map(build_merge_expr, lists))
