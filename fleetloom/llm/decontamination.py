"""Detect benchmark passages in training text using spaced seeds, tolerating word substitutions.

A seed is the hash of the words selected by a fixed mask. Seeds at every document position are
joined to the benchmark seeds, and each hit is verified by comparing the surrounding words. The
masks are lossless: wherever the substitutions fall in a window, at least one mask placement
avoids them all. Only built-in Spark functions are used.

The benchmark is broadcast in blocks of bounded size, so neither the corpus nor its seeds are ever
shuffled, and frequent phrases in the corpus do not cause partition skew.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetloom.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    select_keyed_texts,
    null_to_empty,
    exclude_documents,
)
from fleetloom.operators.barriers import parse_once
from fleetloom.runtime import checkpoint_to_scratch

BLOCK_WORDS = 1_000_000

_PASSAGE_WORDS = 1_024
_RUNS = 256


def _hashed_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria and spaced seed masks; ``#`` in a mask marks a word that is hashed.

    A document overlaps an item if some aligned span of ``window`` consecutive words has at most
    ``substitutions`` mismatches. Positions beyond the end of either text count as mismatches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##.####", "##..#.###")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "A window has at most 32 words, and more words than substitutions."
            )
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("A mask starts and ends with a hashed word.")
        placements = [
            {shift + position for position in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {substituted} are replaced."
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per overlapping pair of document key and ``item_id``.

    Words are runs of letters, marks and digits, compared case-insensitively. ``first_word`` and
    ``last_word`` are the zero-based bounds of the matching words in the document, and
    ``substitutions`` is the minimum over all windows. Null, empty and too-short texts on either
    side never match. The corpus is scanned once per ``block_words`` benchmark words.
    """
    passages = checkpoint_to_scratch(
        _split_into_passage_blocks(benchmark, config.window, block_words), "benchmark"
    )
    (last_block,) = passages.agg(coalesce(F.max("block"), lit(0))).first()
    corpus = parse_once(
        select_keyed_texts(docs), "words", _hashed_words(col("text"))
    ).drop("text")
    corpus_seeds = _with_seeds(corpus, config.masks)
    windows = [
        _verified_windows(corpus_seeds, passages.filter(col("block") == block), config)
        for block in range(last_block + 1)
    ]
    return (
        reduce(DataFrame.union, windows)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of overlapping items.

    For contaminated rows, ``item_id`` identifies the closest match, described by the other
    columns of :func:`find_benchmark_overlaps`. Duplicate rows each get the same result.
    """
    match_details = struct("substitutions", "item_id", "first_word", "last_word")
    overlap_summary = (
        find_benchmark_overlaps(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("n_items"), F.min(match_details).alias("closest"))
    )
    return join_annotations(
        select_keyed_texts(docs).drop("text"), overlap_summary
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_documents(docs, find_benchmark_overlaps(docs, benchmark, config))


def _hashed_words(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _split_into_passage_blocks(
    benchmark: DataFrame, window_size: int, block_words: int
) -> DataFrame:
    """Split items into overlapping passages, in blocks at most one passage over ``block_words``."""
    items = benchmark.select("item_id", null_to_empty("text").alias("text")).distinct()
    items = parse_once(items, "words", _hashed_words(col("text")))
    num_words = size("words")
    starts = when(num_words > 0, sequence(lit(1), num_words, lit(_PASSAGE_WORDS)))
    passages = items.withColumn("start", explode(starts)).select(
        "item_id",
        xxhash64("item_id", "text", "start").alias("passage"),
        F.slice("words", col("start"), _PASSAGE_WORDS + window_size - 1).alias("words"),
    )
    # Compute the running word count in two stages: within hash buckets, then across buckets.
    passages = checkpoint_to_scratch(
        passages.withColumn("run", pmod("passage", lit(_RUNS))), "passages"
    )
    bucket_sizes = passages.groupBy("run").agg(F.sum(size("words")).alias("size"))
    bucket_offset = F.sum("size").over(Window.partitionBy(lit(0)).orderBy("run")) - col(
        "size"
    )
    bucket_cumsum = F.sum(size("words")).over(
        Window.partitionBy("run").orderBy("passage")
    )
    with_offsets = passages.join(
        broadcast(bucket_sizes.select("run", bucket_offset.alias("earlier"))), "run"
    )
    block = floor((col("earlier") + bucket_cumsum - size("words")) / block_words)
    return with_offsets.select("item_id", "passage", "words", block.alias("block"))


def _with_seeds(df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Explode to one row per position ``at`` and mask, hashing the masked words into ``seed``."""
    position = col("at")
    last_position = size("words") - min(map(len, masks))
    with_positions = df.withColumn(
        "at", explode(when(last_position >= 0, sequence(lit(0), last_position)))
    )
    seeds = (
        xxhash64(
            lit(mask_id),
            *(get("words", position + offset) for offset in _hashed_positions(mask)),
        )
        for mask_id, mask in enumerate(masks)
    )
    return with_positions.withColumn("seed", explode(array(*seeds)))


def _build_seed_index(passages: DataFrame, config: OverlapConfig) -> DataFrame:
    """Index seed positions, deduplicated by seed, item and surrounding words.

    Duplicates would all give the same verification result. Without deduplication, a phrase repeated
    many times in both a document and an item would produce a Cartesian product of their positions.
    """
    offsets = range(-config.reach, config.window)
    context_words = array(*(get("words", col("at") + offset) for offset in offsets))
    return (
        _with_seeds(passages, config.masks)
        .groupBy("seed", "item_id", context_words.alias("around"))
        .agg(F.min(struct("passage", "at")).alias("place"))
        .selectExpr("seed", "place.passage", "place.at AS item_at")
    )


def _verified_windows(
    corpus_seeds: DataFrame, passages: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the windows around one block's seed hits that are within the substitution limit."""
    seed_index = _build_seed_index(passages, config)
    max_lookback = config.reach
    passage_words = passages.selectExpr("passage", "item_id", "words AS item_words")
    hits = corpus_seeds.join(broadcast(seed_index), "seed").join(
        broadcast(passage_words), "passage"
    )

    match_bits = (
        when(
            get("words", col("at") + offset)
            == get("item_words", col("item_at") + offset),
            lit(1 << (offset + max_lookback)).cast("bigint"),
        ).otherwise(0)
        for offset in range(-max_lookback, config.window)
    )
    with_bitmask = parse_once(hits, "agreeing", reduce(operator.add, match_bits))
    window_bits = expr(f"shiftright(agreeing, shift) & {(1 << config.window) - 1}L")
    start = col("at") - max_lookback + col("shift")
    windows = with_bitmask.withColumn(
        "shift", explode(lit(list(range(max_lookback + 1))))
    ).select(
        *DOCUMENT_KEY,
        "item_id",
        (start + bit_count(window_bits.bitwiseAND(-window_bits) - 1)).alias(
            "first_word"
        ),
        (start + length(F.bin(window_bits)) - 1).alias("last_word"),
        (config.window - bit_count(window_bits)).alias("substitutions"),
    )
    return windows.filter(col("substitutions") <= config.substitutions)
