from collections import Counter, defaultdict

from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from marginbook.llm.corpus import settled
from marginbook.llm.tokens import resolve_tokenizer_path
from marginbook.sources import workspace
from tests.llm.helpers import prose, with_conflicting_columns


def test_each_stage_applies_and_preserves_clean_documents(spark, corpus, documents):
    benchmark_text = spark.read.parquet(f"{corpus}/benchmark.parquet").first().text
    # The insults and the email address are synthetic test data.
    texts = {
        1: prose(1, 200),
        2: "you stupid idiot, worthless trash",
        3: prose(1, 200) + " more",
        4: f"{prose(4, 50)} {benchmark_text}",
        5: f"{prose(5, 9000)} {benchmark_text}",
        6: "write to jo@example.org",
        7: None,
        8: "",
        None: prose(9, 30),
    }
    input_df = with_conflicting_columns(
        documents([*texts.items(), (1, texts[1])]), "score", "spans", "_original"
    )
    df = input_df = input_df.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("bigint")}
    )
    for (_, stage), dropped_ids in zip(STAGES, [[2], [1, 3], [4], []]):
        counts_before = Counter(row.doc_id for row in df.collect())
        df = settled(stage(spark, df, corpus))
        assert df.dtypes == input_df.dtypes
        assert Counter(row.doc_id for row in df.collect()) == counts_before - Counter(
            dropped_ids
        )

    remaining = {row.doc_id: row for row in df.collect()}
    assert [
        doc_id
        for doc_id in texts
        if doc_id in remaining and remaining[doc_id].text != texts[doc_id]
    ] == [5, 6]
    assert (
        remaining[5].text.rstrip(" .") == prose(5, 9000)
        and remaining[6].text == "write to [EMAIL]"
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in remaining.values()
    )
    assert {(row.score, row.spans, row["_original"]) for row in remaining.values()} == {
        ("mine",) * 3
    }
    sequences = STAGES[-1][1](spark, df, corpus).collect()
    assert {
        segment.doc_id for sequence in sequences for segment in sequence.segments
    } == set(remaining)


def test_run_keeps_only_final_output_and_sequences_decode_to_cleaned_texts(
    spark, corpus, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))
    benchmark_text = spark.read.parquet(f"{corpus}/benchmark.parquet").first().text
    # The email address is synthetic test data.
    rows = [
        (-1, "write to jo@example.org"),
        (-2, f"{prose(2, 9000)} {benchmark_text}"),
        (-3, benchmark_text),
        (-4, prose(4, 30)),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{corpus}/{name}.parquet")
    sequences = run(spark, str(tmp_path)).collect()
    assert len(list(tmp_path.glob("shared/stage-*"))) == 1

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    for (doc_id, _, start, end), row in sorted(
        (segment, row) for row in sequences for segment in row.segments
    ):
        tokens_by_doc[doc_id] += row.input_ids[start:end]
    texts = {
        doc_id: tokenizer.decode(token_ids).rstrip(" .")
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts == {-1: "write to [EMAIL]", -2: prose(2, 9000), -4: prose(4, 30)}


def test_empty_tables_produce_no_sequences(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert run(spark, str(tmp_path)).collect() == []
