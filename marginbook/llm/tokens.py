"""Exact token counts for a subword tokenizer, with a fast path for pre-tokens that encode as a single token.

A vocabulary entry does not always encode as its own token, because earlier merges can segment it differently. The
merges are therefore applied once to the whole vocabulary, before any text is read, to verify which entries do. A
pre-token in that set counts as 1 after a hash lookup. The remaining pre-tokens are deduplicated per chunk and merged.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marginbook.llm.corpus import apply_text_udf, sanitized_text
from marginbook.llm.kernels.bpe import MergeRules, pre_tokenize
from marginbook.llm.kernels.texts import sums
from marginbook.llm.kernels.vocabularies import (
    JsonVocabulary,
    SentencePieceVocabulary,
    Vocabulary,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class TokenCounter:
    """The tokenizer state that a task needs to count tokens. Its size depends only on the vocabulary.

    Attributes:
        split: Pre-tokenizes texts, returning the pre-tokens and each text's offset into them.
        merges: Counts the tokens in each pre-token by applying the merge rules.
        whole_tokens: Vocabulary entries verified to encode as a single token on their own.
        special_tokens: Strings that count as one token wherever they occur.
    """

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    merges: MergeRules | Vocabulary
    whole_tokens: pa.Array
    special_tokens: tuple[str, ...]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self.special_tokens:
            return self._count_ordinary(texts)
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        parts = pc.split_pattern_regex(
            texts.cast(pa.string()), "|".join(map(re.escape, longest_first))
        )
        return (
            sums(self._count_ordinary(parts.flatten()) + 1, parts.offsets.to_numpy())
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = self.split(texts)
        encoded = pre_tokens.dictionary_encode()
        to_merge = pc.indices_nonzero(
            pc.invert(pc.is_in(encoded.dictionary, self.whole_tokens))
        ).to_numpy()
        counts = np.ones(len(encoded.dictionary), np.int64)
        counts[to_merge] = self.merges.count(encoded.dictionary.take(to_merge))
        return sums(counts[encoded.indices.to_numpy()], offsets)


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """The given file, or else ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def load_token_counter(path: str | None = None) -> TokenCounter:
    """Load a ``tokenizers`` BPE ``.json`` or a SentencePiece ``.model``, and verify its single-token entries.

    Plain byte-level BPE uses vectorized pre-tokenization and merging, which is fastest; other tokenizers delegate both
    steps to their library. A tokenizer is rejected if a text's token count is not the sum over its pre-tokens.
    """
    file = resolve_tokenizer_path(path)
    if file.suffix == ".model":
        sp_vocab = SentencePieceVocabulary(file.read_bytes())
        return TokenCounter(
            sp_vocab.pre_tokenize,
            sp_vocab,
            _verify_whole_tokens(sp_vocab.strings(), sp_vocab),
            (),
        )

    config = json.loads(raw_json := file.read_text("utf-8"))
    if unsupported := find_unsupported_features(config):
        raise ValueError(f"cannot count by pre-tokens with {', '.join(unsupported)}")
    special_tokens = tuple(token["content"] for token in config["added_tokens"])
    if not is_plain_byte_level(config):
        vocab = JsonVocabulary(raw_json)
        return TokenCounter(
            vocab.pre_tokenize,
            vocab,
            _verify_whole_tokens(vocab.strings(), vocab),
            special_tokens,
        )

    token_to_id = config["model"]["vocab"]
    byte_to_unicode = _byte_to_unicode_table()
    merges = parse_merges(config["model"])
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_unicode)}
    token_bytes = [
        token.translate(unicode_to_byte).encode("latin-1")
        for token in token_to_id
        if token not in special_tokens
    ]
    return TokenCounter(
        pre_tokenize, merges, _verify_whole_tokens(token_bytes, merges), special_tokens
    )


def count_tokens(documents: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text``, without BOS or EOS tokens.

    An existing column with that name is replaced, and all others are preserved. Null and empty texts have 0 tokens, and
    invalid UTF-8 bytes count as replacement characters. Rows are counted independently, and empty input yields empty
    output. A very long text takes tens of times its size in memory, and near-linear time even if it is one pre-token.
    """
    counts = apply_text_udf(
        lambda texts: pa.array(counter.count(texts)),
        "bigint",
        sanitized_text().cast("binary"),
    )
    return documents.withColumn("n_tokens", counts)


def _verify_whole_tokens(
    tokens: list[str] | list[bytes], merges: MergeRules | Vocabulary
) -> pa.Array:
    candidates = pa.array(tokens, pa.large_binary())
    return candidates.filter(merges.count(candidates) == 1)


def _byte_to_unicode_table() -> list[str]:
    """Return the character that represents each byte in the tokenizer file.

    Visible Latin-1 characters map to themselves, and the remaining bytes map to consecutive code points from U+0100.
    """
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def parse_merges(model: dict) -> MergeRules:
    """Parse the merge rules from the ``model`` section of a byte-level tokenizer config."""
    ids = model["vocab"]
    rules = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in rules], np.int64)
        .reshape(-1, 3)
        .T
    )
    ranks = np.arange(len(merged))
    creation_rank = np.full(max(ids.values()) + 1, -1)
    np.maximum.at(creation_rank, merged, ranks)
    if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
        raise ValueError("a merge rule uses a token that a later rule makes")
    pairs = left << 32 | right
    order = np.argsort(pairs)
    byte_tokens = np.array([ids[char] for char in _byte_to_unicode_table()], np.int32)
    return MergeRules(
        byte_tokens,
        pairs[order],
        np.append(order, len(order)).astype(np.int32),
        merged.astype(np.int32),
    )


def find_unsupported_features(config: dict) -> list[str]:
    """Return the tokenizer features that prevent encoding each pre-token independently."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    added_tokens = config["added_tokens"]
    features = {
        "a model other than BPE": model.get("type") != "BPE",
        "dropout": model.get("dropout"),
        "no pre-tokenizer": not pre_tokenizer,
        "a prefix for the first word only": '"prepend_scheme": "first"'
        in json.dumps(pre_tokenizer),
        "added tokens that depend on their neighbours": any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        "normalised added tokens": config["normalizer"]
        and any(token["normalized"] for token in added_tokens),
    }
    return [name for name, present in features.items() if present]


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer with no unsupported features is byte-level BPE without any extra processing."""
    pre_tokenizer = config["pre_tokenizer"]
    extra_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            config["model"].get,
            ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
        ),
    ]
    return pre_tokenizer["type"] == "ByteLevel" and not any(extra_options)
