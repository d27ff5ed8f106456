"""Pack tokenised documents into as few training sequences as possible, with minimal splitting.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of
bounded size, each a representative sample of the length distribution. Each group is packed with
best-fit decreasing and then improved by local search: underfull bins move pieces, or swap them one
for one or two for one, whenever that increases the sum of squared bin loads. This concentrates
free space in a few bins until they are empty. The least-loaded bins of several groups are then
merged hierarchically for further swaps, so each group's leftover capacity is not wasted.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetloom.llm.batches import (
    binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_batches,
    concat_ranges,
)
from fleetloom.llm.corpus import join_annotations, select_keyed_texts
from fleetloom.llm.encoders import Vocabulary
from fleetloom.runtime import checkpoint_to_scratch

SEQUENCE_TOKENS = 2_048
GROUP_PIECES = 16_384

Bin = list[int]

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "file bigint, row_index bigint, length bigint, sequence_id bigint, offset bigint, "
    "group bigint, settled boolean"
)


def split_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise documents into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids, so null or empty text yields a piece of
    length one. ``ids`` holds little-endian uint32 values. Duplicate rows yield duplicate pieces.
    ``vocabulary_path`` points to a ``tokenizers`` file or a SentencePiece model.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(Vocabulary.read(vocabulary_path))
    )
    split_fn = partial(
        _tokenize_and_split,
        definition=vocabulary_broadcast,
        capacity=capacity,
        end_id=end_id,
    )
    return (
        limit_arrow_batch_size(select_keyed_texts(docs))
        .select("doc_id", "text")
        .mapInArrow(split_fn, _PIECE_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, preserving other columns.

    Existing columns with those names are replaced. Ties are broken by ``doc_id`` and ``piece``, so
    if that key is unique, the result does not depend on partitioning. Each task holds the lengths
    of one group of about ``group_pieces`` rows, even if every ``doc_id`` is identical or null; it
    never receives the token ids. Empty input yields no sequences.
    """
    pieces = checkpoint_to_scratch(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(1, math.ceil(pieces.count() / group_pieces))
    key_cols = ["doc_id", "piece"]
    # Rows with the same key hash to the same group, so salt skewed keys with the stored row index.
    skewed_keys = (
        pieces.groupBy(*key_cols).count().filter(col("count") > group_pieces // 8)
    )
    row_id_exprs = "xxhash64(_metadata.file_name) AS file", "_metadata.row_index"
    piece_lengths = join_annotations(
        pieces.selectExpr(*key_cols, "length", *row_id_exprs), skewed_keys, key_cols
    )
    salted_hash = xxhash64(*key_cols, when(col("count").isNotNull(), col("row_index")))
    partitioned = piece_lengths.withColumn(
        "group", pmod(salted_hash, lit(num_groups))
    ).repartition(num_groups, "group")

    # Both sides have one row per piece, so neither should be broadcast, however well it compresses.
    placements = _compute_placements(
        partitioned, num_groups, capacity, group_pieces
    ).hint("merge")
    packed = pieces.selectExpr("struct(*) AS row", *row_id_exprs).join(
        placements, ["row_index", "file"]
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can fit it."""
    bins: list[Bin] = []
    bins_by_load = _BinSizeIndex()
    for length in sorted(lengths, reverse=True):
        load = bins_by_load.largest_up_to(capacity - length)
        if load:
            bin_id = bins_by_load.any_at(load)
            bins_by_load.remove(load, bin_id)
        else:
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(length)
        bins_by_load.add(load + length, bin_id)
    return bins


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap lengths between underfull bins in place until convergence; return the non-empty bins."""
    while _run_swap_pass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ):
        pass
    return [items for items in bins if items]


class _BinSizeIndex:
    """An index from positive sizes to bin ids, with a bitset of the sizes in use."""

    def __init__(self) -> None:
        self._numbers: dict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 1

    def add(self, size: int, bin_id: int) -> None:
        self._numbers[size][bin_id] = None
        self._in_use |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._numbers[size][bin_id]
        if not self._numbers[size]:
            self._in_use ^= 1 << size

    def largest_up_to(self, limit: int) -> int:
        """Return the largest indexed size that is at most ``limit``, or 0 if there is none."""
        return (self._in_use & ((2 << limit) - 1)).bit_length() - 1

    def any_at(self, size: int) -> int:
        """Return the most recently added bin id for ``size``."""
        return next(reversed(self._numbers[size]))


def _swap_candidates(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of one or two of a bin's lengths to a combination that produces it."""
    sorted_lengths = sorted(items)
    candidate_lengths = [
        n for i, n in enumerate(sorted_lengths) if i < 2 or sorted_lengths[i - 2] != n
    ]
    return {
        sum(subset): subset
        for size in (2, 1)
        for subset in combinations(candidate_lengths, size)
    }


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with less-loaded bins. Return whether any changed.

    Moving load from an emptier bin to a fuller one always increases the sum of squared loads.
    """
    bins.sort(key=sum, reverse=True)
    candidates = [_swap_candidates(items) for items in bins]
    donor_index = _BinSizeIndex()
    changed = False

    def update_index(operation, bin_id: int) -> None:
        for size in candidates[bin_id]:
            operation(size, bin_id)

    for bin_id in range(len(bins)):
        update_index(donor_index.add, bin_id)
    for receiver, items in enumerate(bins):
        update_index(donor_index.remove, receiver)
        while items and (free_space := capacity - sum(items)):
            gain, outgoing_size = max(
                (donor_index.largest_up_to(n + free_space) - n, n)
                for n in (0, *candidates[receiver])
            )
            if gain <= 0:
                break
            donor = donor_index.any_at(outgoing_size + gain)
            if sum(items) + gain <= sum(bins[donor]):
                break
            update_index(donor_index.remove, donor)
            transfers = (receiver, donor, outgoing_size), (
                donor,
                receiver,
                outgoing_size + gain,
            )
            for source, target, size in transfers:
                for length in candidates[source].get(size, ()):
                    bins[source].remove(length)
                    bins[target].append(length)
            candidates[receiver], candidates[donor] = _swap_candidates(
                items
            ), _swap_candidates(bins[donor])
            update_index(donor_index.add, donor)
            changed = True
    return changed


def _compute_placements(
    partitioned: DataFrame, num_groups: int, capacity: int, group_pieces: int
) -> DataFrame:
    """Pack each group, then hierarchically regroup the least-loaded bins until one group remains.

    Each group carries over as many pieces as one bin can hold, capped at half the group size. The
    fan-in is limited so that merged groups are no larger than the initial ones. Swaps never open a
    new bin, so no merge level can add a sequence.
    """
    max_carryover = max(1, min(capacity, group_pieces // 2))
    fan_in = max(2, group_pieces // max_carryover)

    def pack_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = rows["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
        first_id = rows["group"][0].as_py()
        bins = {
            first_id + i * num_groups: items
            for i, items in enumerate(best_fit_decreasing(lengths, capacity))
        }
        return _refine_placements(rows, bins, capacity, max_carryover)

    def repack_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by(
            [(name, "ascending") for name in ("length", "sequence_id", "offset")]
        )
        bins = defaultdict(list)
        for sequence_id, length in zip(
            rows["sequence_id"].to_pylist(), rows["length"].to_pylist()
        ):
            bins[sequence_id].append(length)
        return _refine_placements(rows, bins, capacity, max_carryover)

    placements = partitioned.groupBy("group").applyInArrow(
        pack_group, _PLACEMENT_SCHEMA
    )
    final_dfs = []
    remaining_groups = num_groups
    while remaining_groups > 1:
        placements = checkpoint_to_scratch(placements, "places")
        remaining_groups = math.ceil(remaining_groups / fan_in)
        final_dfs.append(placements.filter("settled"))
        carryover = placements.filter("NOT settled").withColumn(
            "group", col("group") % remaining_groups
        )
        placements = (
            carryover.repartition(remaining_groups, "group")
            .groupBy("group")
            .applyInArrow(repack_group, _PLACEMENT_SCHEMA)
        )
    return reduce(DataFrame.union, final_dfs, placements)


def _refine_placements(
    rows: pa.Table, bins: dict[int, Bin], capacity: int, max_carryover: int
) -> pa.Table:
    """Improve ``bins`` (keyed by sequence id) and assign ``rows`` (by ascending length) to them."""
    sorted_bins = sorted(improve_by_swaps(list(bins.values()), capacity), key=sum)
    piece_counts = np.array(list(map(len, sorted_bins)))
    lengths = np.concatenate(sorted_bins)
    bin_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    is_final = (np.diff(token_offsets[bin_offsets]) == capacity) | (
        bin_offsets[1:] > max_carryover
    )
    length_order = np.argsort(lengths, kind="stable")
    bin_ids = np.repeat(np.arange(len(piece_counts)), piece_counts)[length_order]
    return pa.table(
        {
            "file": rows["file"],
            "row_index": rows["row_index"],
            "length": lengths[length_order],
            "sequence_id": np.array(list(bins))[bin_ids],
            "offset": token_offsets[length_order] - token_offsets[bin_offsets[bin_ids]],
            "group": rows["group"],
            "settled": is_final[bin_ids],
        }
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in slice_batches(batches):
        encode = encode or Vocabulary(*definition.value).encoder()
        ids, offsets = encode(batch["text"].to_pylist())
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": binary_array(ids, 4 * piece_offsets),
            }
        )
