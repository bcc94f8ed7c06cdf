import pytest
from tokenizers import Tokenizer

from marginbook.llm.jobs import training_sequences
from marginbook.llm.packing import SEQUENCE_LENGTHS
from marginbook.llm.sequences import fill_sequences
from marginbook.llm.tokens import resolve_tokenizer_path
from tests.llm.helpers import prose, normalize_rows, with_conflicting_columns

COSTS = {8: 10, 20: 21, 50: 60}


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


def assert_round_trip(sequences, rows, tokenizer, lengths):
    """Assert that segments cover each sequence up to its padding and exactly match the documents' token chunks."""
    eos_id = tokenizer.token_to_id("<|endoftext|>")
    max_length = max(lengths)
    actual = []
    expected = []
    for _, n_tokens, ids, segments in sequences:
        assert len(ids) == min(
            length for length in lengths if length >= n_tokens
        ) and set(ids[n_tokens:]) <= {eos_id}
        assert [segment.start for segment in segments] + [n_tokens] == [0] + [
            segment.end for segment in segments
        ]
        actual += [
            (doc_id, offset, ids[start:stop])
            for doc_id, offset, start, stop in segments
        ]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, eos_id]
        expected += [
            (doc_id, offset, ids[offset : offset + max_length])
            for offset in range(0, len(ids), max_length)
        ]
    assert normalize_rows(actual) == normalize_rows(expected)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_edge_case_rows_round_trip_across_multiple_pools(
    documents, tokenizer, as_if_large
):
    rows = [(seed, prose(seed, seed % 17)) for seed in range(120)]
    rows += [
        (None, "no id é中"),
        (200, None),
        (201, prose(0, 3000)),
        *[(202, "the same row")] * 60,
    ]
    sequences_df = fill_sequences(
        with_conflicting_columns(documents(rows), "ids", "pool"),
        tokenizer,
        costs=COSTS,
        pool_tokens=4000,
    )
    assert_round_trip(sequences_df.collect(), rows, tokenizer, COSTS)
    assert fill_sequences(documents([]), tokenizer).collect() == []


def test_rejects_tokenizer_with_truncation_or_missing_eos_token(documents, tokenizer):
    with pytest.raises(ValueError, match="</s>"):
        fill_sequences(documents([]), tokenizer, "</s>")
    tokenizer.enable_truncation(5)
    with pytest.raises(ValueError, match="truncate"):
        fill_sequences(documents([]), tokenizer)


def test_sample_corpus_round_trips_with_low_padding(
    spark, corpus, corpus_texts, tokenizer
):
    sequences = training_sequences(spark, corpus).collect()
    assert_round_trip(sequences, corpus_texts.items(), tokenizer, SEQUENCE_LENGTHS)
    assert (
        sum(row.n_tokens for row in sequences)
        / sum(len(row.input_ids) for row in sequences)
        > 0.99
    )
