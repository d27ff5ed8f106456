"""Encode batches of text as token ids using any ``tokenizers`` or SentencePiece vocabulary."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from fleetloom.llm.batches import lengths_to_offsets
from fleetloom.llm.bpe import is_supported_tokenizer, resolve_vocabulary_path
from fleetloom.llm.tokens import BatchEncoder

# The concatenated token ids of all texts, and each text's offset into that array.
Encoded = tuple[np.ndarray, np.ndarray]


class Vocabulary(NamedTuple):
    """An in-memory copy of a vocabulary file, so executors do not need access to the file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.json`` or ``.model`` file, or the default vocabulary in ``TOKENIZER_DIR``."""
        file_path = resolve_vocabulary_path(path)
        if file_path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{file_path} is neither a tokenizers file nor a SentencePiece model."
            )
        return cls(file_path.suffix, file_path.read_bytes())

    def encoder(self) -> Callable[[list[str]], Encoded]:
        """Build a library-equivalent encoder with no truncation, padding or added special tokens."""
        if self.suffix == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _concat_encodings(map(model.encode, texts))
        tokenizer_json = self.content.decode()
        if is_supported_tokenizer(tokenizer_json):
            return BatchEncoder(tokenizer_json).encode
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: _concat_encodings(
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )


def _concat_encodings(encodings: Iterable[list[int]]) -> Encoded:
    arrays = [np.array(ids, np.uint32) for ids in encodings]
    return np.concatenate(arrays), lengths_to_offsets(
        np.array([len(ids) for ids in arrays])
    )
