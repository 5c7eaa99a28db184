import pytest

from tests.support import data_dir, collect_sorted_tuples
from yardbook.llm.cli import main
from yardbook.llm.language import train_language_model
from yardbook.llm.token_files import read_token_files
from yardbook.sources.tables import table_path


def table(name):
    return table_path(data_dir("sf0.001"), name)


@pytest.mark.parametrize(
    ("command", "name", "rows"),
    [
        ("fingerprints", "documents", 200),
        ("redact", "documents", 200),
        ("chats", "conversations", 20),
    ],
)
def test_command_writes_output(spark, tmp_path, command, name, rows):
    main([command, table(name), f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == rows


@pytest.mark.parametrize(
    ("command", "name", "column"),
    [
        (
            ["hard-negatives", "--anchors=vec_id < 3", "--negatives=1"],
            "embeddings",
            "negative_id",
        ),
        (["prefixes"], "conversations", "saved_tokens"),
        (["pack", "--capacity=512"], "documents", "ids"),
    ],
)
def test_command_forwards_options(spark, tmp_path, command, name, column):
    main([*command, table(name), f"{tmp_path}/result"])
    assert not spark.read.parquet(f"{tmp_path}/result").select(column).isEmpty()


def test_tokens_command_appends_end_id_to_each_document(spark, tmp_path):
    main(["tokens", table("documents"), str(tmp_path), "--end-id=7"])
    last_tokens = [
        ids[-4:]
        for (ids,) in collect_sorted_tuples(
            read_token_files(spark, str(tmp_path)), "ids"
        )
    ]
    assert last_tokens == [b"\x07\x00\x00\x00"] * 200


def test_languages_command_uses_saved_model_instead_of_training(spark, tmp_path):
    french_df = spark.read.parquet(table("documents")).filter("lang = 'fr'")
    train_language_model(french_df, units=2, steps=1).save(spark, f"{tmp_path}/model")
    main(
        [
            "languages",
            table("documents"),
            f"{tmp_path}/result",
            f"--model={tmp_path}/model",
        ]
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"), "lang")
    ) == {("fr",)}
