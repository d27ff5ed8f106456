"""Build and query an index of exact token counts for every document prefix.

With the counts stored, truncating to a token budget or counting a prefix's tokens is an array
lookup in Spark, with no re-encoding. A longer prefix can have fewer tokens, so counts are not
monotonic and truncating the token sequence at the budget would not give the same results.

Tasks split each batch of text into words with vectorized operations and encode each distinct word
once (``bpe.py``). Results match the ``tokenizers`` library without added special tokens.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    greatest,
    least,
    left,
    lit,
    octet_length,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from fleetloom.llm.batches import (
    binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_batches,
    concat_ranges,
)
from fleetloom.llm.bpe import MergeTable, PrefixTable, read_vocabulary
from fleetloom.llm.corpus import select_keyed_texts

PART_CHARACTERS = 3_000_000

_UNSEEN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)
_WHITESPACE = re.compile("[ \n]")
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")

# The only character that lowercases to two characters.
_DOTTED_I = "İ"

_INDEX_SCHEMA = "doc_id bigint, text string, n_bytes bigint, n_tokens bigint, prefix_tokens array<int>"


def index_prefixes(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens``.

    ``prefix_tokens[k]`` is the number of tokens in the first ``k`` characters of ``text``, for ``k``
    from 0 to its length. ``text`` is NFC-normalized, as in the tokenizer; ``n_bytes`` is the size of
    the original input. Null text is treated as empty and has no tokens. Rows are indexed
    independently, without a shuffle, so duplicate rows and null ids are preserved.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    texts = select_keyed_texts(docs).select(
        "doc_id", "text", octet_length("text").alias("n_bytes")
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        partial(_index_batches, definition=definition), _INDEX_SCHEMA
    )


def tokens_in_prefix(prefix_length: Column | int) -> Column:
    """Return the token count of an indexed row's prefix, clamping its length to the text length."""
    text_length = size("prefix_tokens") - 1
    return get(
        "prefix_tokens", least(greatest(lit(prefix_length), lit(0)), text_length)
    )


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length of an indexed row's longest prefix with at most ``max_tokens`` tokens."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, k: when(count <= max_tokens, k).otherwise(0)
    )
    text_length = size("prefix_tokens") - 1
    return when(col("n_tokens") <= max_tokens, text_length).otherwise(
        array_max(valid_lengths)
    )


def truncated_to(max_tokens: Column | int) -> Column:
    """Return an indexed row's longest prefix with at most ``max_tokens`` tokens."""
    return left("text", max_prefix_length(max_tokens))


class _WordSpans(NamedTuple):
    """Pre-tokenized words, each stored as a character range and an index into the distinct words."""

    starts: np.ndarray
    ends: np.ndarray
    distinct: np.ndarray
    table: PrefixTable
    byte_offsets: np.ndarray
    broken_contractions: list[int]


class BatchEncoder:
    """Encodes texts in batches, using ``tokenizers`` for case mapping and character classes."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._special_ids)) or '(?!)'})"
        )
        self._merges = MergeTable(definition)
        self._kind = np.zeros(0x110000, np.uint8)
        self._width = np.zeros(0x110000, np.uint8)
        self._lower = np.zeros(0x110000, np.uint32)

    def composed(self, text: str) -> str:
        """Apply the ``tokenizers`` NFC normalization, leaving special tokens intact."""
        if unicodedata.is_normalized("NFC", text):
            return text
        return "".join(map(NFC().normalize_str, self._special.split(text)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        texts = [self.composed(text) for text in texts]
        joined = " ".join(texts)
        # Replace each special token with a single-digit placeholder, then overwrite its id below.
        ordinary = self._special.sub(lambda match: "0".ljust(len(match[0])), joined)
        special_matches = [*self._special.finditer(joined)]
        starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        positions = np.append(
            starts, [match.start() for match in special_matches]
        ).astype(np.int64)
        id_chunks = []
        token_offsets = np.zeros_like(positions)
        for chunk in _chunk_text(ordinary):
            ids, chunk_offsets = self._encode_ordinary(chunk, positions)
            id_chunks.append(ids)
            token_offsets = token_offsets + chunk_offsets
            positions = positions - len(chunk)
        ids = np.concatenate(id_chunks)
        ids[token_offsets[len(starts) :]] = [
            self._special_ids[match[0]] for match in special_matches
        ]
        return ids, token_offsets[: len(starts)]

    def count_prefixes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for all prefixes of NFC-normalized texts, and per-text offsets."""
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        joined = " " + " ".join(texts)
        # A partial special token is encoded as ordinary text; a complete one is a single token.
        ordinary = self._special.sub(lambda match: match[0][:-1] + " ", joined)
        count_chunks = []
        for chunk in _chunk_text(ordinary):
            count_chunks.append(
                self._count_ordinary(chunk)
                + (count_chunks[-1][-1] if count_chunks else 0)
            )
        counts = np.concatenate(count_chunks)
        if spans := [match.span() for match in self._special.finditer(joined)]:
            preceding_positions, last_positions = np.array(spans).T - 1
            corrections = np.zeros_like(counts)
            corrections[last_positions] = (
                counts[preceding_positions] + 1 - counts[last_positions]
            )
            counts += np.cumsum(corrections, dtype=np.int32)
        return counts - np.repeat(counts[offsets[:-1]], np.diff(offsets)), offsets

    def _encode_ordinary(
        self, text: str, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``text`` and the number of tokens before each position."""
        words = self._split(text)
        token_ids, offsets = self._merges.word_ids(words.table)
        counts = np.diff(offsets)[words.distinct]
        word_indices = np.searchsorted(
            words.starts, positions + np.searchsorted(_find_dotted_i(text), positions)
        )
        return (
            token_ids[concat_ranges(offsets[words.distinct], counts)],
            lengths_to_offsets(counts)[word_indices],
        )

    def _count_ordinary(self, text: str) -> np.ndarray:
        """Return the token count of the prefix up to and including each character."""
        words = self._split(text)
        table = words.table
        lengths = words.ends - words.starts
        char_indices = concat_ranges(words.starts, lengths)
        shift = table.offsets[words.distinct] - words.byte_offsets[words.starts] - 1
        partial_counts = table.final_count[table.node][
            words.byte_offsets[1:][char_indices] + np.repeat(shift, lengths)
        ]
        word_totals = np.zeros(len(words.byte_offsets), np.int32)
        word_totals[words.ends] = partial_counts[np.cumsum(lengths) - 1]
        counts = np.cumsum(word_totals[:-1], dtype=np.int32)
        for position in words.broken_contractions:
            partial_counts[np.searchsorted(char_indices, position)] = 2
        counts[char_indices] += partial_counts
        dotted_i_positions = _find_dotted_i(text)
        return np.delete(
            counts, dotted_i_positions + np.arange(len(dotted_i_positions))
        )

    def _split(self, text: str) -> _WordSpans:
        """Lowercase and pre-tokenize ``text``, then encode the prefixes of each distinct word."""
        utf32_bytes = text.replace(_DOTTED_I, _DOTTED_I.lower()).encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        char_class = self._kind[code_points]
        if not char_class.all():
            self._learn(np.unique(code_points[char_class == _UNSEEN]))
            char_class = self._kind[code_points]
        lowered = self._lower[code_points].tobytes().decode("utf-32-le")

        is_boundary = np.ones(len(char_class) + 1, bool)
        is_boundary[1:-1] = (char_class[1:] != char_class[:-1]) | (
            char_class[1:] == _DIGIT
        )
        spans = (match.span() for match in _CONTRACTION.finditer(lowered))
        contractions = [(start, end) for start, end in spans if is_boundary[start]]
        for start, end in contractions:
            is_boundary[start + 1], is_boundary[end] = False, True
        boundaries = np.flatnonzero(is_boundary)
        is_word = char_class[boundaries[:-1]] != _SPACE

        byte_offsets = lengths_to_offsets(self._width[code_points])
        segments = binary_array(lowered.encode(), byte_offsets[boundaries])
        encoded = segments.filter(is_word).dictionary_encode()
        return _WordSpans(
            starts=boundaries[:-1][is_word],
            ends=boundaries[1:][is_word],
            distinct=encoded.indices.to_numpy(),
            table=self._merges.encode_prefixes(*flatten_bytes(encoded.dictionary)),
            byte_offsets=byte_offsets,
            # A three-character contraction truncated to two characters pre-tokenizes as two words.
            broken_contractions=[
                start + 1 for start, end in contractions if end - start == 3
            ],
        )

    def _learn(self, points: np.ndarray) -> None:
        for code_point in points.tolist():
            lower = self._normalizer.normalize_str(chr(code_point))
            if not self._splitter.pre_tokenize_str(lower):
                self._kind[code_point] = _SPACE
            elif len(self._splitter.pre_tokenize_str("a" + lower)) == 1:
                self._kind[code_point] = _LETTER
            elif len(self._splitter.pre_tokenize_str("!" + lower)) == 1:
                self._kind[code_point] = _OTHER
            else:
                self._kind[code_point] = _DIGIT
            self._lower[code_point], self._width[code_point] = ord(lower), len(
                lower.encode()
            )


def _chunk_text(text: str) -> Iterator[str]:
    """Split text into chunks at whitespace to limit memory usage on very long inputs."""
    start = 0
    while match := _WHITESPACE.search(text, start + PART_CHARACTERS):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _find_dotted_i(text: str) -> np.ndarray:
    return np.array([match.start() for match in re.finditer(_DOTTED_I, text)], np.int64)


def _index_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or BatchEncoder(definition.value)
        texts = [encoder.composed(text) for text in batch["text"].to_pylist()]
        counts, offsets = encoder.count_prefixes(texts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_bytes": batch["n_bytes"].cast(pa.int64()),
                "n_tokens": counts[offsets[1:] - 1].astype(np.int64),
                "prefix_tokens": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), counts
                ),
            }
        )
