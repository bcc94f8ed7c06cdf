import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marginbook.llm.jobs import token_counts
from marginbook.llm.kernels.bpe import MergeRules
from marginbook.llm.tokens import DEFAULT_TOKENIZER, count_tokens, load_token_counter
from tests.llm.helpers import prose, normalize_rows, with_conflicting_columns

FOLDER = Path(os.environ["TOKENIZER_DIR"])
OTHER_TOKENIZER_FILES = ["word_bpe_49k.json", "piece_bpe_32k.model"]


@pytest.fixture(scope="module")
def counter():
    return load_token_counter()


def reference_token_counts(texts, path=FOLDER / DEFAULT_TOKENIZER):
    if path.suffix == ".model":
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=str(path)).encode(
                    [text or "" for text in texts]
                ),
            )
        )
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, *OTHER_TOKENIZER_FILES])
def test_counts_match_reference_tokenizer_on_edge_cases(name):
    fragments = [
        *"'''   \n\t\r\v\x00\x1c\x85\xa0 　aA1²½é中😀́.-_",
        "s",
        "t",
        "re",
        "ve",
        "ll",
        "d",
        "m",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|", "aaaaa", "=====", "<s>", "<0x0A>", "</w>", "▁"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x110000, 97)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [f"a{chr(code_point)}1 {chr(code_point)}'s" for code_point in code_points]
    texts += ["a" * 100_001, " " * 50_000 + "x", prose(1, 2000).replace(" ", "")]
    counts = load_token_counter(str(FOLDER / name)).count(pa.array(texts, pa.binary()))
    assert counts.tolist() == reference_token_counts(texts, FOLDER / name)


def test_fast_path_excludes_vocab_entries_that_encode_to_multiple_tokens(tmp_path):
    config = json.loads((FOLDER / DEFAULT_TOKENIZER).read_text())
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"] = ["b c", "a b", "ab c"]
    config["added_tokens"] = []
    (path := tmp_path / "tiny.json").write_text(json.dumps(config))
    tiny_counter = load_token_counter(str(path))
    assert [
        token for token in tiny_counter.whole_tokens.to_pylist() if len(token) > 1
    ] == [b"bc", b"ab"]
    assert (
        tiny_counter.count(pa.array([b"abc", b"ab"])).tolist()
        == reference_token_counts(["abc", "ab"], path)
        == [2, 1]
    )


def test_bpe_merges_run_only_on_distinct_out_of_vocab_pieces(counter, monkeypatch):
    merged, original_count = [], MergeRules.count
    monkeypatch.setattr(
        MergeRules,
        "count",
        lambda self, pieces: merged.extend(pieces.to_pylist())
        or original_count(self, pieces),
    )
    counter.count(pa.array([b"The cat saw zxqv and zxqv."]))
    assert merged == [b" zxqv"]


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    config = json.loads((FOLDER / DEFAULT_TOKENIZER).read_text())
    config["model"]["dropout"] = 0.1
    (path := tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        load_token_counter(str(path))


@pytest.mark.parametrize("name", OTHER_TOKENIZER_FILES)
def test_other_tokenizer_types_work_in_spark_tasks(documents, name):
    texts = [None, "", " ", "The  CAT\n", prose(0, 5000)]
    token_counter = load_token_counter(str(FOLDER / name))
    assert len(token_counter.whole_tokens) > 30_000
    result = (
        count_tokens(documents(list(enumerate(texts))), token_counter)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert normalize_rows(result) == normalize_rows(
        enumerate(reference_token_counts(texts, FOLDER / name))
    )


def test_handles_null_empty_duplicate_and_long_rows(documents, counter):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "same"),
        (3, "same"),
        (4, prose(0, 100_000)),
    ]
    result = (
        count_tokens(with_conflicting_columns(documents(rows), "n_tokens"), counter)
        .select("doc_id", "n_tokens")
        .collect()
    )
    doc_ids, texts = zip(*rows)
    assert normalize_rows(result) == normalize_rows(
        zip(doc_ids, reference_token_counts(texts))
    )
    assert count_tokens(documents([]), counter).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, counter):
    # Synthetic test data that is deliberately invalid UTF-8.
    corrupt_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert [
        count_tokens(corrupt_df, counter).select("n_tokens").first()[0]
    ] == reference_token_counts(["a�b"])


def test_report_matches_reference_on_sample_corpus(spark, corpus, corpus_texts):
    counts = reference_token_counts(corpus_texts.values())
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(corpus_texts.items(), counts)
    ]
    assert normalize_rows(token_counts(spark, corpus).collect()) == normalize_rows(
        expected
    )
