"""Adapters for tokenizers other than plain byte-level BPE.

Pre-tokenization and merging are separate steps, so that whole tokens can be looked up in between. The underlying
libraries normalise the texts and merge the pre-tokens, one at a time.
"""

import re
from abc import ABC, abstractmethod
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marginbook.llm.kernels.texts import sizes_to_offsets

# SentencePiece encodes a space as U+2581.
_SPACED_WORD = re.compile("▁+[^▁]*|[^▁]+")

# Later fields of a protocol buffer override earlier ones. These bytes encode a model's normalizer_spec (field 3) with
# add_dummy_prefix (3) and remove_extra_whitespaces (4) set to false.
_PRESERVE_WHITESPACE_PROTO = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])


class Vocabulary(ABC):
    """A tokenizer whose tokens never cross pre-token boundaries."""

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of valid UTF-8 texts, and each text's offset into them."""
        pre_tokens = [
            self._split(text) for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return pa.array(
            chain.from_iterable(pre_tokens), pa.large_binary()
        ), sizes_to_offsets(np.fromiter(map(len, pre_tokens), int))

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token."""
        return np.fromiter(
            (
                len(self._merge(pre_token.decode()))
                for pre_token in pre_tokens.to_pylist()
            ),
            np.int64,
        )

    @abstractmethod
    def strings(self) -> list[str]:
        """Return the vocabulary entries in the same representation as pre-tokens."""

    @abstractmethod
    def _split(self, text: str) -> list[str]: ...

    @abstractmethod
    def _merge(self, pre_token: str) -> list: ...


class JsonVocabulary(Vocabulary):
    """A BPE tokenizer from the ``tokenizers`` library, with an optional normalizer and end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)

    def strings(self) -> list[str]:
        suffix = self._tokenizer.model.end_of_word_suffix or ""
        return sorted(
            {
                token.removesuffix(suffix)
                for token in self._tokenizer.get_vocab(with_added_tokens=False)
            }
        )

    def _split(self, text: str) -> list[str]:
        if (normalizer := self._tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return (
            [
                pre_token
                for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]
            if text
            else []
        )

    def _merge(self, pre_token: str) -> list:
        return self._tokenizer.model.tokenize(pre_token)


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model. A pre-token is a word with its leading spaces, so no piece may span two words."""

    def __init__(self, model_proto: bytes):
        self._on_texts = SentencePieceProcessor(model_proto=model_proto)
        self._on_words = SentencePieceProcessor(
            model_proto=model_proto + _PRESERVE_WHITESPACE_PROTO
        )
        if not all(map(_SPACED_WORD.fullmatch, self.strings())):
            raise ValueError(
                "a vocabulary whose pieces span several words cannot be counted word by word"
            )

    def strings(self) -> list[str]:
        return self._on_texts.id_to_piece(list(range(len(self._on_texts))))

    def _split(self, text: str) -> list[str]:
        return _SPACED_WORD.findall(self._on_texts.normalize(text))

    def _merge(self, pre_token: str) -> list:
        return self._on_words.encode(pre_token)
