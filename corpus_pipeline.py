"""Five-stage pipeline that turns raw documents into sampled SentencePiece ids.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of column names. Texts are never
truncated. Documents without text are dropped in the first stage, and every stage accepts an
empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.llm.corpus import held_out, materialize, get_tokenizer_path
from yardbook.llm.decontamination import drop_contaminated
from yardbook.llm.jaccard_join import drop_near_duplicates
from yardbook.llm.language import filter_by_language, train_language_model
from yardbook.llm.pieces import MODEL_FILE, PieceModel, encode_documents
from yardbook.llm.secret_scan import calibrate_scanner, redact_documents
from yardbook.sources.scratch import IterationCheckpointer
from yardbook.sources.tables import read_table

BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers for the rest of the session.

    Executors and their Python workers retain the buffers of their largest batch for all later
    stages. The setting is not restored because a stage's result is evaluated lazily.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages.

    Rows are classified by text only. Duplicate rows are kept or dropped together and count once in
    training. Rows with a null id or language are classified but excluded from training.
    """
    _limit_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs.filter(~held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last. Duplicate rows are reduced to one, and rows that share only an id are
    treated as distinct documents.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked by its own text, even when ids are null or not unique. Duplicate rows are
    kept or dropped together.
    """
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute ``n_chars`` if the column exists.

    All rows are kept regardless of id, and null texts remain null.
    """
    _limit_arrow_batch_size(spark)
    return redact_documents(docs, calibrate_scanner(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one segmentation per text and return ``doc_id``, ``piece_ids`` and ``n_pieces``.

    Sampling is seeded by the id, even a null one, so duplicate rows get the same pieces. Null or
    empty texts produce no pieces.
    """
    _limit_arrow_batch_size(spark)
    return encode_documents(docs, PieceModel(get_tokenizer_path(MODEL_FILE)))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=checkpointer)
    return docs
