import random
from functools import reduce

import corpus_pipeline
from tests.llm.texts import documents, random_text
from tests.support import make_df, collect_sorted_tuples
from yardbook.llm.corpus import materialize, get_tokenizer_path
from yardbook.llm.pieces import MODEL_FILE, PieceModel


def write_tables(spark, folder, texts, benchmark_text):
    docs_df = documents(spark, enumerate(texts))
    docs_df = docs_df.selectExpr(
        "*", "'xx' AS lang", "CAST(length(text) AS bigint) AS n_chars"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = make_df(
        spark, [{"item_id": 0, "text": benchmark_text}], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return docs_df


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 80) for _ in range(20)] + [random_text(rng, 50_000)]
    benchmark_text = random_text(rng, 25)
    rejected_texts = [
        None,
        "",
        "1234 !",
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{random_text(rng, 40)} {benchmark_text}",
    ]
    # The password is a fake test value.
    write_tables(
        spark,
        tmp_path,
        [*clean_texts, "my password=hunter2hunter2 here", *rejected_texts],
        benchmark_text,
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = encoded_df.select(
        "doc_id", PieceModel(get_tokenizer_path(MODEL_FILE)).decode("piece_ids")
    )
    assert collect_sorted_tuples(decoded_df) == list(
        enumerate([*clean_texts, "my password=[SECRET] here"])
    )


def test_empty_input_preserves_schema(spark, tmp_path):
    input_df = write_tables(spark, tmp_path, [], "an item")
    *filters, (_, encode) = corpus_pipeline.STAGES
    filtered_df = reduce(
        lambda df, stage: stage[1](spark, df, str(tmp_path)), filters, input_df
    )
    assert filtered_df.dtypes == input_df.dtypes
    assert encode(spark, filtered_df, str(tmp_path)).collect() == []


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark, tmp_path):
    rng = random.Random(2)
    benchmark_text, (a, b, c, d) = random_text(rng, 25), (
        random_text(rng, 60) for _ in range(4)
    )
    write_tables(spark, tmp_path, [], benchmark_text)
    expected = [(1, a), (2, b), (2, c), (None, d)]
    rows = [
        *expected,
        (1, a),
        (None, a),
        (None, None),
        (2, f"{a} {benchmark_text} {b}"),
        (None, benchmark_text),
    ]
    df = input_df = documents(spark, rows).selectExpr(
        "*", "if(doc_id = 1, 'xx', NULL) AS lang"
    )

    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), expected_count in zip(filters, (8, 6, 4, 4)):
        df = materialize(stage(spark, df, str(tmp_path)))
        assert (df.dtypes, df.count()) == (input_df.dtypes, expected_count)
    decoded_text = PieceModel(get_tokenizer_path(MODEL_FILE)).decode("piece_ids")
    assert set(
        collect_sorted_tuples(
            encode(spark, df, str(tmp_path)).select("doc_id", decoded_text)
        )
    ) == set(expected)
