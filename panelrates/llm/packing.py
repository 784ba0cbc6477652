"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Pieces are partitioned into pools of bounded size, and each pool is packed with best-fit decreasing. A pool whose
sequence count equals its lower bound is certified optimal. The remaining pools are paired, and the pieces in their
underfilled sequences are repacked together and redistributed. Packing shuffles only lengths, not token ids.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrates.llm.bin_packing import best_fit_decreasing, lower_bound
from panelrates.llm.tokenizing import TOKEN_ID, token_ids
from panelrates.operators.joins import broadcast_if_small
from panelrates.operators.ranking import with_row_number
from panelrates.runtime import write_scratch
from panelrates.tasks import map_groups

SEQUENCE_TOKENS = 4096
# Pools are paired within window partitions of at most this many pools.
_NEIGHBOURHOOD = 1024
_PLACEMENT_COLUMNS = (
    "row",
    "position",
    "length",
    "pool",
    "sequence_id",
    "offset",
    "n_sequences",
    "lower_bound",
)
_PLACEMENT_SCHEMA = ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)


@dataclass(frozen=True)
class PackingResult:
    """Packed ``pieces`` with ``sequence_id`` and ``offset``, plus each pool's ``n_sequences`` and ``lower_bound``."""

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence, with concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        )
        return self.pieces.groupBy("sequence_id").agg(
            F.aggregate(
                sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the binary ``ids``. A null or empty text
    produces one piece containing only the end id.
    """
    encoded = docs.select(
        "doc_id",
        token_ids(docs.sparkSession, "text", tokenizer_path, end_id).alias("ids"),
    )
    bytes_per_token = TOKEN_ID.itemsize
    chunk_starts = F.sequence(
        F.lit(1), F.length("ids"), F.lit(capacity * bytes_per_token)
    )
    chunks = F.transform(
        chunk_starts,
        lambda start: F.substring("ids", start, capacity * bytes_per_token),
    )
    return encoded.select("doc_id", F.posexplode(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / bytes_per_token).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = 50_000, exchanges: int = 2
) -> PackingResult:
    """Assign each piece a sequence and offset by ``length``, so that no sequence exceeds ``capacity`` or has gaps.

    All columns are preserved, and duplicate rows are placed separately. A null length counts as 0, and a length outside
    0 to ``capacity`` raises an error. The result is independent of the input partitioning.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    numbered = wrapped.withColumns(
        {"shuffled": F.xxhash64("piece"), "row": F.monotonically_increasing_id()}
    )
    materialized = write_scratch(numbered, "pieces")
    length = F.coalesce("piece.length", F.lit(0)).cast("bigint")
    valid_length = F.when(length.between(0, capacity), length).otherwise(
        F.raise_error(f"Lengths must be 0 to {capacity}")
    )
    items = with_row_number(
        materialized.select("row", "shuffled", valid_length.alias("length")),
        ["shuffled", "row"],
    )
    n_pools = max(-(-materialized.count() // pool_size), 1)
    pooled = items.select(
        "row", "position", "length", (F.col("position") % n_pools).alias("pool")
    )
    placements = write_scratch(
        map_groups(pooled, ["pool"], partial(_pack_pool, capacity), _PLACEMENT_SCHEMA),
        "placed",
    )

    finalized = []
    for exchange_round in range(exchanges):
        pairs = write_scratch(
            _pair_uncertified_pools(placements, exchange_round), "pool-pairs"
        )
        if pairs.isEmpty():
            break
        pairs = broadcast_if_small(pairs)
        repacked = map_groups(
            placements.join(pairs, "pool"),
            ["pair"],
            partial(_repack_pool_pair, capacity),
            _PLACEMENT_SCHEMA,
        )
        finalized.append(placements.join(pairs, "pool", "left_anti"))
        placements = write_scratch(repacked, "placed")
    placements = reduce(DataFrame.unionByName, finalized, placements)

    # Force a sort-merge join: placements have one row per piece, so never broadcast them, however small their files.
    packed = materialized.join(
        placements.select("row", "sequence_id", "offset").hint("merge"), "row"
    )
    return PackingResult(
        packed.select("piece.*", "sequence_id", "offset"), _get_pool_bounds(placements)
    )


def _get_pool_bounds(placements: DataFrame) -> DataFrame:
    return placements.select("pool", "n_sequences", "lower_bound").distinct()


def _pair_uncertified_pools(placements: DataFrame, exchange_round: int) -> DataFrame:
    """Assign a ``pair`` id to pools above their lower bound, omitting unpaired pools. Pairings vary by round."""
    uncertified = _get_pool_bounds(placements).where(
        F.col("n_sequences") > F.col("lower_bound")
    )
    window = Window.partitionBy(F.floor(F.col("pool") / _NEIGHBOURHOOD)).orderBy(
        F.xxhash64("pool", F.lit(exchange_round))
    )
    is_first = F.row_number().over(window) % 2 == 1
    partner = F.when(is_first, F.lead("pool").over(window)).otherwise(
        F.lag("pool").over(window)
    )
    paired = uncertified.select("pool", partner.alias("partner")).dropna()
    return paired.select("pool", F.least("pool", "partner").alias("pair"))


def _pack_pool(capacity: int, pool: pa.Table) -> pa.Table:
    return _with_pool_bounds(_pack_best_fit(pool.to_pandas(), capacity), capacity)


def _repack_pool_pair(capacity: int, pair: pa.Table) -> pa.Table:
    """Repack the underfilled sequences of two pools if that reduces their count, then redistribute them.

    The first pool gets the fullest sequences while their total free space stays below ``capacity``, making it optimal.
    """
    items = pair.to_pandas()
    is_underfilled = items.groupby("sequence_id")["length"].transform("sum") < capacity
    best_packing = min(
        items[is_underfilled],
        _pack_best_fit(items[is_underfilled], capacity),
        key=lambda df: df["sequence_id"].nunique(),
    )
    free_space = (
        capacity - best_packing.groupby("sequence_id")["length"].sum()
    ).sort_values(kind="stable")
    first_pool_sequences = free_space.index[free_space.cumsum() < capacity]
    pool_ids = np.where(
        best_packing["sequence_id"].isin(first_pool_sequences),
        items["pool"].min(),
        items["pool"].max(),
    )
    return _with_pool_bounds(
        pd.concat([items[~is_underfilled], best_packing.assign(pool=pool_ids)]),
        capacity,
    )


def _pack_best_fit(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack with best-fit decreasing. A sequence's id is its first piece's position, which is unique across pools."""
    items = items.sort_values("position")
    first_piece_indices, offsets = best_fit_decreasing(
        items["length"].to_numpy(), capacity
    )
    return items.assign(
        sequence_id=items["position"].to_numpy()[first_piece_indices], offset=offsets
    )


def _with_pool_bounds(items: pd.DataFrame, capacity: int) -> pa.Table:
    pools = items.groupby("pool")
    with_bounds = items.assign(
        n_sequences=pools["sequence_id"].transform("nunique"),
        lower_bound=pools["length"].transform(
            lambda lengths: lower_bound(lengths.to_numpy(), capacity)
        ),
    )
    return pa.table(
        {name: with_bounds[name].to_numpy(np.int64) for name in _PLACEMENT_COLUMNS}
    )
