"""Exact substring deduplication using suffix sorting over a prefix-free parse.

A window is duplicated if its suffix shares a prefix of at least the window length with an adjacent
suffix in sorted order. Identical windows have the same first trigger (``prefix_free.py``), so
suffixes can be sorted per trigger, in parallel:

1. Parse all texts and count the triggers. Triggers that occur once need no suffix comparison.
2. Extract the context of each remaining occurrence, then deduplicate and count the contexts. This
   compacts repetitive text: a million copies become one row.
3. Sort the suffixes of each trigger's contexts and emit the unique windows.
4. All other windows of those triggers are duplicates; remove the bytes they cover.

Hashes are only used to group candidates. Matches are compared by bytes, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    length,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetloom.llm.batches import (
    binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_batches,
    concat_ranges,
    rebatch_by_group,
)
from fleetloom.llm.corpus import DOCUMENT_KEY, join_annotations, select_keyed_texts
from fleetloom.llm.prefix_free import TriggerParser, sort_suffixes
from fleetloom.runtime import checkpoint_to_scratch

MIN_BYTES = 200
MAX_TRIGGER_CONTEXTS = 2_048

_CONTEXT_BATCH_SIZE = 2_048
_EXTRACT_BATCH_SIZE = 16_384
_KEY_SCHEMA = "doc_id bigint, checksum int"
_RUN_SCHEMA = f"{_KEY_SCHEMA}, first int, last int"


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    trigger_contexts: int = MAX_TRIGGER_CONTEXTS,
) -> DataFrame:
    """Return the key and sorted, maximal byte ``spans`` of each document with repeated text.

    A byte is in a span if it is covered by a substring of ``min_bytes`` that also occurs elsewhere,
    in the same text or another. Each span has a ``start`` and an exclusive ``end``. No task holds
    more than ``trigger_contexts`` contexts per trigger. ``docs`` is read twice, in any row order.
    """
    parser = TriggerParser(min_bytes)
    texts = limit_arrow_batch_size(select_keyed_texts(docs))
    trigger_counts = texts.mapInArrow(
        partial(_count_triggers, parser=parser), f"{_RUN_SCHEMA}, trigger bigint, n int"
    )
    # These rows depend on how texts are batched, so checkpoint before the shuffle. Otherwise a
    # retried task could read its input in another order and downstream tasks would mix attempts.
    trigger_counts = checkpoint_to_scratch(trigger_counts, "sightings")
    is_recurring = F.sum("n").over(Window.partitionBy("trigger")) > 1
    candidates = trigger_counts.withColumn("recurring", is_recurring).filter(
        "recurring"
    )
    candidates = checkpoint_to_scratch(
        _merge_runs_per_document(candidates, "suspects"), "suspects"
    )

    contexts = join_annotations(texts, candidates, how="inner").mapInArrow(
        partial(_extract_contexts, parser=parser),
        f"{_KEY_SCHEMA}, first int, trigger bigint, trigger_at int, context binary",
    )
    contexts = checkpoint_to_scratch(
        _deduplicate_contexts(contexts.withColumn("n", lit(1))), "contexts"
    )
    partitioned = _split_skewed_groups(contexts, parser, trigger_contexts).repartition(
        "trigger"
    )
    unique_runs = partitioned.sortWithinPartitions("trigger").mapInArrow(
        partial(_find_unique_windows, parser=parser), _RUN_SCHEMA
    )

    included_runs = candidates.withColumnRenamed("suspects", "runs").withColumn(
        "sign", lit(1)
    )
    excluded_runs = unique_runs.select(
        *DOCUMENT_KEY, array(struct("first", "last")), lit(-1)
    )
    return _covered_spans(included_runs.union(excluded_runs), min_bytes)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    trigger_contexts: int = MAX_TRIGGER_CONTEXTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    All occurrences are removed, including the first, and matches never cross document boundaries.
    Nothing is removed from null or short texts. Duplicate rows are treated like any other copies.
    """
    rows = _with_kept_parts(
        select_keyed_texts(docs), find_repeated_spans(docs, min_bytes, trigger_contexts)
    )
    return rows.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        concat_ws("", col("parts").cast("array<string>")).cast("binary").alias("kept"),
    )


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all columns.

    Partially covered characters are removed entirely, and ``n_chars`` is updated if present. Edited
    documents left empty or whitespace-only are dropped. Documents without repeats are unchanged.
    """
    rows = select_keyed_texts(docs, struct("*").alias("row"))
    rows = _with_kept_parts(
        rows, find_repeated_spans(docs, min_bytes), whole_characters=True
    )
    remaining_text = concat_ws("", col("parts").cast("array<string>"))
    is_unchanged = size("spans") == 0
    rows = rows.withColumn("rest", explode(array(when(~is_unchanged, remaining_text))))
    updated_row = col("row").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("rest").cast(docs.schema["n_chars"].dataType)
        )
    filtered = rows.filter(is_unchanged | col("rest").rlike(r"\S"))
    return filtered.select(
        inline(array(when(is_unchanged, col("row")).otherwise(updated_row)))
    )


def _merge_runs_per_document(runs: DataFrame, output_col: str) -> DataFrame:
    """Merge adjacent or overlapping window runs into a sorted, disjoint array per document."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("first", "last")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("first") > prev_max_last + 1, lit(True))
    numbered = runs.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(window_spec)
    )
    merged = numbered.groupBy(*DOCUMENT_KEY, "run").agg(
        struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
            "joined"
        )
    )
    return merged.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("joined")).alias(output_col)
    )


def _deduplicate_contexts(contexts: DataFrame) -> DataFrame:
    """Deduplicate and count contexts. The location is only valid, and needed, when ``n`` is 1."""
    location_aggs = (F.min(name).alias(name) for name in (*DOCUMENT_KEY, "first"))
    return contexts.groupBy("trigger", "trigger_at", "context").agg(
        F.sum("n").alias("n"), *location_aggs
    )


def _split_skewed_groups(
    contexts: DataFrame, parser: TriggerParser, max_contexts: int
) -> DataFrame:
    """Split the contexts of skewed triggers into individual windows, keyed by window hash.

    Skew occurs at the boundaries of a passage shared by many different documents.
    """
    group_sizes = contexts.groupBy("trigger").agg(count("*").alias("crowd"))
    flagged = join_annotations(
        contexts, group_sizes.filter(col("crowd") > max_contexts), ["trigger"]
    )
    offset = col("skip")
    offsets = explode(sequence(lit(0), length("context") - parser.window))
    window = substring("context", offset + 1, parser.window)
    windows = (
        flagged.filter("crowd IS NOT NULL")
        .withColumn("skip", offsets)
        .withColumns(
            {
                "context": window,
                "trigger": xxhash64(window),
                "trigger_at": col("trigger_at") - offset,
                "first": col("first") + offset,
            }
        )
    )
    return (
        flagged.filter("crowd IS NULL")
        .drop("crowd")
        .unionByName(_deduplicate_contexts(windows))
    )


def _covered_spans(signed_runs: DataFrame, window_size: int) -> DataFrame:
    """Return the byte spans of windows that are in a run with sign 1 and in none with sign -1."""
    deltas = signed_runs.select(*DOCUMENT_KEY, "sign", inline("runs")).selectExpr(
        *DOCUMENT_KEY, "stack(2, first, sign, last + 1, -sign) AS (first, step)"
    )
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("first")
    coverage = deltas.withColumns(
        {
            "level": F.sum("step").over(window_spec),
            "next": lead("first").over(window_spec),
        }
    )
    repeated = coverage.filter("level > 0 AND next > first")
    covered = repeated.withColumn("last", col("next") + window_size - 2)
    spans = transform(
        "spans",
        lambda run: struct(run["first"].alias("start"), (run["last"] + 1).alias("end")),
    )
    return _merge_runs_per_document(covered, "spans").withColumn("spans", spans)


def _with_kept_parts(
    rows: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Add each row's ``spans`` and a ``parts`` column with the byte strings outside them."""
    rows = join_annotations(rows, spans).withColumns(
        {"spans": coalesce("spans", array()), "octets": col("text").cast("binary")}
    )

    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        """Return the nearest UTF-8 character boundary in the given direction."""
        positions = [offset + direction * distance for distance in range(4)]
        continuation_flags = (
            substring("octets", p + 1, 1).between(b"\x80", b"\xbf") for p in positions
        )
        return coalesce(
            *(
                when(~is_continuation, p)
                for is_continuation, p in zip(continuation_flags, positions)
            )
        )

    def slice_bytes(start: Column, end: Column) -> Column:
        if whole_characters:
            start = align_to_char_boundary(start, 1)
            end = align_to_char_boundary(end, -1)
        return substring("octets", start + 1, greatest(end - start, lit(0)))

    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", length("octets"))
    return rows.withColumn("parts", zip_with(starts, ends, slice_bytes))


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build a batch from the selected rows' document keys and ``columns`` cast to int32."""
    keys = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
    return pa.record_batch(
        keys | {name: c.astype(np.int32) for name, c in columns.items()}
    )


def _find_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values within a group."""
    continues = mask[1:] & mask[:-1] & (group_ids[1:] == group_ids[:-1])
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~continues
    is_end[:-1] &= ~continues
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def _count_triggers(
    batches: Iterator[pa.RecordBatch], parser: TriggerParser
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct trigger in each batch slice, with its count capped at 2.

    Further occurrences of a trigger are already known to be duplicates. They are emitted as runs
    under synthetic keys to avoid skew: a frequent trigger sends only one row per slice to its task.
    """
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        triggers = parser.triggers(data, offsets)
        _, unique_indices, inverse, counts = np.unique_all(triggers.fingerprint)
        run_starts, run_ends = _find_runs(counts[inverse] > 1, triggers.text)
        # Sort into document order so that the document keys compress well.
        unique_indices.sort()
        keys = triggers.fingerprint[unique_indices]
        counts = counts[inverse[unique_indices]]
        row_indices = triggers.text[np.append(unique_indices, run_starts)]
        first = (
            triggers.first[np.append(unique_indices, run_starts)] - offsets[row_indices]
        )
        last = triggers.last[np.append(unique_indices, run_ends)] - offsets[row_indices]
        synthetic_keys = keys.sum() + np.arange(len(run_starts))
        capped_counts = np.append(np.minimum(counts, 2), np.full(len(run_starts), 2))
        output = _build_keyed_batch(
            batch, row_indices, first=first, last=last, n=capped_counts
        )
        yield output.add_column(4, "trigger", pa.array(np.append(keys, synthetic_keys)))


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], parser: TriggerParser
) -> Iterator[pa.RecordBatch]:
    """Extract the context of each trigger occurrence within its document's candidate runs."""
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        triggers = parser.triggers(data, offsets)
        runs = batch["suspects"].flatten()
        parent_indices = pc.list_parent_indices(batch["suspects"])
        bounds = np.column_stack(
            [runs.field("first").to_numpy(), runs.field("last").to_numpy() + 1]
        )
        bounds = (bounds + offsets[parent_indices.to_numpy(), None]).ravel()
        candidates = np.flatnonzero(
            np.searchsorted(bounds, triggers.first, side="right") % 2
        )
        for chunk in np.split(
            candidates, range(_EXTRACT_BATCH_SIZE, len(candidates), _EXTRACT_BATCH_SIZE)
        ):
            row_indices, positions, first, last, fingerprint = (
                column[chunk] for column in triggers
            )
            lengths = last - first + parser.window
            output = _build_keyed_batch(
                batch,
                row_indices,
                first=first - offsets[row_indices],
                trigger_at=positions - first,
            )
            context = binary_array(
                data[concat_ranges(first, lengths)], lengths_to_offsets(lengths)
            )
            output = output.add_column(3, "trigger", pa.array(fingerprint))
            yield output.append_column("context", context)


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], parser: TriggerParser
) -> Iterator[pa.RecordBatch]:
    """Emit runs of windows whose context occurs once and that match neither adjacent suffix."""
    for batch in rebatch_by_group(batches, "trigger", _CONTEXT_BATCH_SIZE):
        trigger_at = batch["trigger_at"].to_numpy().astype(np.int64)
        suffixes = sort_suffixes(parser, batch["context"], trigger_at)
        matches_previous = suffixes.shared >= parser.window
        is_duplicate = matches_previous | np.append(matches_previous[1:], False)
        offsets = lengths_to_offsets(np.bincount(suffixes.context))
        is_unique = np.empty(offsets[-1], bool)
        is_unique[offsets[suffixes.context] + suffixes.start] = ~is_duplicate
        context_ids = np.repeat(np.arange(len(batch)), np.diff(offsets))
        run_starts, run_ends = _find_runs(
            is_unique & (batch["n"].to_numpy() == 1)[context_ids], context_ids
        )
        shift = (batch["first"].to_numpy() - offsets[:-1])[context_ids[run_starts]]
        yield _build_keyed_batch(
            batch,
            context_ids[run_starts],
            first=run_starts + shift,
            last=run_ends + shift,
        )
