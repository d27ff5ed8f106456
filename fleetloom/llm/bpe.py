"""Byte-pair encoding (BPE) of every prefix of a word, using dynamic programming.

Removing the last token from a BPE encoding gives the encoding of the remaining prefix. Storing
only the last token of each prefix is therefore enough to describe all prefix encodings:
``count[i] = count[i - length(last[i])] + 1``.

The last token of a prefix starts as its final byte and grows by merging leftwards. Until it
merges, the bytes to its left merge independently of it, so its candidate left neighbours are the
tokens on the right spine of the preceding token's merge tree. It merges with the earliest
candidate for which that merge ranks before the candidate's own next merge.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd

from fleetloom.llm.batches import lengths_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Supported tokenizer settings: lowercasing, whitespace removal and an end-of-word suffix.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"

# Bytes that byte-level vocabularies map to their own code point; the rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# With fewer words than this remaining, a scalar loop is faster than vectorized operations.
_FEW_WORDS = 64


def resolve_vocabulary_path(path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the default vocabulary file in ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def is_supported_tokenizer(definition: str) -> bool:
    """Return whether a ``tokenizers`` definition uses the settings this module supports."""
    settings = json.loads(definition)
    normalizers = [
        step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])
    ]
    first_split = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    actual = (
        normalizers,
        first_split.get("pattern"),
        settings["model"].get("end_of_word_suffix"),
    )
    return actual == (_NORMALIZERS, {"Regex": _SPLIT_PATTERN}, _WORD_END)


def read_vocabulary(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file as text, raising ``ValueError`` if it is unsupported."""
    file = resolve_vocabulary_path(path)
    if not is_supported_tokenizer(definition := file.read_text("utf-8")):
        raise ValueError(f"{file} is not a lower-casing BPE vocabulary with word ends.")
    return definition


@dataclass
class PrefixTable:
    """BPE encodings of all prefixes of a batch of words.

    Identical prefixes share a node, and node 0 is the empty prefix. ``node`` has one entry per
    input byte. ``last`` and ``count`` hold a node's last token and token count as a prefix of a
    longer word; ``final_last`` and ``final_count`` hold the same for a complete word.
    """

    offsets: np.ndarray
    node: np.ndarray
    last: np.ndarray
    count: np.ndarray
    final_last: np.ndarray
    final_count: np.ndarray

    def node_of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the nodes for the first ``lengths`` bytes of the words at ``starts``."""
        return np.where(lengths > 0, self.node[starts + lengths - 1], 0)


class MergeTable:
    """A BPE merge table. Tokens are indexed by rank (creation order), not by vocabulary id.

    Ranks 0 to 255 are single bytes, and 256 to 511 are the same bytes at the end of a word.
    """

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        fallback_codes = iter(range(256, 512))
        alphabet = [
            chr(byte if byte in _PRINTABLE else next(fallback_codes))
            for byte in range(256)
        ]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        symbols = [
            *alphabet,
            *(char + _WORD_END for char in alphabet),
            *map("".join, pairs),
        ]
        ranks = {symbol: n for n, symbol in enumerate(symbols)}
        merges = [(ranks[left], ranks[right]) for left, right in pairs]
        if len(ranks) < len(symbols) or any(
            max(p) >= n for n, p in enumerate(merges, 512)
        ):
            raise ValueError(
                "Every token must arise from exactly one merge of earlier tokens."
            )
        lengths = [1] * 512
        for left, right in merges:
            lengths.append(lengths[left] + lengths[right])
        self.size = len(symbols)
        self.ids = np.array([model["vocab"][symbol] for symbol in symbols], np.uint32)
        self.length = np.array(lengths)
        self.right_part = np.array([-1] * 512 + [right for _, right in merges])
        self._merge_of = {
            left * self.size + right: n for n, (left, right) in enumerate(merges, 512)
        }
        self._pairs = pd.Index(list(self._merge_of))

    def encode_prefixes(self, data: np.ndarray, offsets: np.ndarray) -> PrefixTable:
        """Encode the prefixes of all words together, advancing one byte per iteration."""
        table = PrefixTable(
            offsets, *(np.zeros(len(data) + 1, np.int32) for _ in range(5))
        )
        starts, ends = offsets[:-1], offsets[1:]
        parents = np.zeros(len(starts), np.int64)
        depth = 0
        next_node = 1
        while len(starts) >= _FEW_WORDS:
            codes, edges = pd.factorize(parents * 256 + data[starts + depth])
            table.node[starts + depth] = parents = next_node + codes
            prefix_starts = np.empty(len(edges), np.int64)
            prefix_starts[codes] = starts
            new_nodes = slice(next_node, next_node + len(edges))
            depth = depth + 1
            next_node = next_node + len(edges)
            table.last[new_nodes], table.count[new_nodes] = self._extend(
                table, prefix_starts, depth, edges % 256
            )
            final = self._extend(table, prefix_starts, depth, edges % 256 + 256)
            table.final_last[new_nodes], table.final_count[new_nodes] = final
            has_more = starts + depth < ends
            starts = starts[has_more]
            ends = ends[has_more]
            parents = parents[has_more]
        for start, end in zip(starts.tolist(), ends.tolist()):
            table.node[start + depth : end] = np.arange(
                next_node, next_node + end - start - depth
            )
            for pos, byte in enumerate(
                data[start + depth : end].tolist(), start + depth
            ):
                table.last[next_node], table.count[next_node] = self._extend_one(
                    table, start, pos, byte
                )
                final = self._extend_one(table, start, pos, byte + 256)
                table.final_last[next_node], table.final_count[next_node] = final
                next_node += 1
        return table

    def word_ids(self, table: PrefixTable) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack through the table to get the words' token ids and each word's offset."""
        starts = table.offsets[:-1]
        lengths = np.diff(table.offsets)
        word_nodes = table.node_of(starts, lengths)
        offsets = lengths_to_offsets(table.final_count[word_nodes])
        ids = np.empty(offsets[-1], np.uint32)
        tokens = table.final_last[word_nodes]
        positions = offsets[1:] - 1
        while len(tokens):
            ids[positions] = self.ids[tokens]
            lengths = lengths - self.length[tokens]
            has_more = lengths > 0
            starts = starts[has_more]
            positions = positions[has_more] - 1
            lengths = lengths[has_more]
            tokens = table.last[table.node_of(starts, lengths)]
        return ids, offsets

    def _joined(self, neighbours: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's next merge, or -1, given the last token of the preceding prefix."""
        best_merges = np.full(len(tokens), -1)
        active = np.arange(len(tokens))
        rank_limit = np.full(len(tokens), self.size)
        while len(active):
            merged = (
                self._pairs.get_indexer(neighbours * self.size + tokens[active]) + 512
            )
            can_merge = (merged >= 512) & (merged < rank_limit)
            best_merges[active[can_merge]] = merged[can_merge]
            is_composite = neighbours >= 512
            active = active[is_composite]
            rank_limit = neighbours[is_composite]
            neighbours = self.right_part[rank_limit]
        return best_merges

    def _extend(
        self, table: PrefixTable, starts: np.ndarray, depth: int, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the last token and token count of each ``depth``-byte prefix from its last byte."""
        active = np.arange(len(tokens))
        while len(active := active[self.length[tokens[active]] < depth]):
            left_nodes = table.node[
                starts[active] + depth - self.length[tokens[active]] - 1
            ]
            codes, pairs = pd.factorize(
                table.last[left_nodes] * np.int64(self.size) + tokens[active]
            )
            best_merges = self._joined(*np.divmod(pairs, self.size))[codes]
            active = active[best_merges >= 0]
            tokens[active] = best_merges[best_merges >= 0]
        return (
            tokens,
            table.count[table.node_of(starts, depth - self.length[tokens])] + 1,
        )

    def _extend_one(
        self, table: PrefixTable, start: int, pos: int, token: int
    ) -> tuple[int, int]:
        """Scalar version of :meth:`_extend` for the prefix from ``start`` to ``pos`` inclusive."""
        while (left_end := pos - self.length.item(token)) >= start:
            left_node = table.node.item(left_end)
            neighbour = table.last.item(left_node)
            rank_limit = self.size
            best_merge = None
            while neighbour >= 0:
                merged = self._merge_of.get(neighbour * self.size + token, rank_limit)
                if merged < rank_limit:
                    best_merge = merged
                neighbour, rank_limit = self.right_part.item(neighbour), neighbour
            if best_merge is None:
                return token, table.count.item(left_node) + 1
            token = best_merge
        return token, 1
