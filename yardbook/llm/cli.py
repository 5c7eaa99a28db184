"""Run one corpus operator over a Parquet table."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm import packing, pieces, token_files
from yardbook.llm.chat import format_conversations
from yardbook.llm.corpus import get_tokenizer_path
from yardbook.llm.decontamination import find_contamination
from yardbook.llm.fingerprints import fingerprint, to_hex
from yardbook.llm.hard_negatives import mine_hard_negatives
from yardbook.llm.jaccard_join import jaccard_classes
from yardbook.llm.language import LanguageModel, train_language_model
from yardbook.llm.lsh_forest import Forest
from yardbook.llm.prefix_trie import build_conversation_trie
from yardbook.llm.repeats import remove_repeats
from yardbook.llm.secret_scan import calibrate_scanner, redact_documents
from yardbook.llm.toxicity import ToxicityModel, train_toxicity_model
from yardbook.session import build_session
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.tables import STRICT_READ_OPTIONS


def _read(path: str) -> DataFrame:
    return (
        build_session("yardbook corpus")
        .read.options(**STRICT_READ_OPTIONS)
        .parquet(path)
    )


def _load_or_train_model(
    kind: type, rows: DataFrame, folder: str | None, train: Callable
):
    """Load the model from ``folder``, or train a new one and save it if ``folder`` is set."""
    model = kind.load(rows.sparkSession, folder) if folder else None
    if model is None:
        model = train()
        if folder:
            model.save(rows.sparkSession, folder)
    return model


def fingerprints(rows: DataFrame, options: Namespace) -> DataFrame:
    """Fingerprint each document's paragraphs."""
    return rows.select("doc_id", to_hex(fingerprint("text")).alias("fingerprint"))


def languages(rows: DataFrame, options: Namespace) -> DataFrame:
    """Identify each document's language."""
    model = _load_or_train_model(
        LanguageModel, rows, options.model, lambda: train_language_model(rows)
    )
    return rows.select("doc_id", model.identify().alias("found")).select(
        "doc_id", "found.*"
    )


def toxicity(rows: DataFrame, options: Namespace) -> DataFrame:
    """Score each document's toxicity."""
    labels = create_local_dataframe(rows.sparkSession, [], "doc_id bigint, toxic int")
    labels = _read(options.labels) if options.labels else labels
    model = _load_or_train_model(
        ToxicityModel, rows, options.model, lambda: train_toxicity_model(rows, labels)
    )
    return rows.select("doc_id", model.score().alias("score"))


def near_duplicates(rows: DataFrame, options: Namespace) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_classes(rows, options.words, Forest(options.threshold))


def repeats(rows: DataFrame, options: Namespace) -> DataFrame:
    """Remove long repeated substrings."""
    return remove_repeats(rows, options.window)


def contamination(rows: DataFrame, options: Namespace) -> DataFrame:
    """Find the benchmark items that each document contains."""
    return find_contamination(rows, _read(options.benchmark))


def redact(rows: DataFrame, options: Namespace) -> DataFrame:
    """Redact the secrets in each document."""
    return redact_documents(rows, calibrate_scanner(rows))


def chats(rows: DataFrame, options: Namespace) -> DataFrame:
    """Format conversations as training text with a loss mask."""
    return format_conversations(rows)


def sample_pieces(rows: DataFrame, options: Namespace) -> DataFrame:
    """Sample a SentencePiece segmentation of each document."""
    model = pieces.PieceModel(
        options.vocabulary or get_tokenizer_path(pieces.MODEL_FILE)
    )
    return pieces.encode_documents(rows, model, options.alpha, options.seed)


def tokens(rows: DataFrame, options: Namespace) -> None:
    """Write the documents' token ids as binary shard files."""
    tokenizer_path = options.vocabulary or get_tokenizer_path(
        token_files.TOKENIZER_FILE
    )
    token_files.write_token_files(rows, options.output, tokenizer_path, options.end_id)


def hard_negatives(rows: DataFrame, options: Namespace) -> DataFrame:
    """Mine hard negatives: rows with other labels that score just below each anchor's positives."""
    return mine_hard_negatives(
        rows, F.expr(options.anchors), options.positives, options.negatives
    )


def prefixes(rows: DataFrame, options: Namespace) -> DataFrame:
    """List the nodes of the conversation prefix trie."""
    return build_conversation_trie(rows).nodes


def pack(rows: DataFrame, options: Namespace) -> DataFrame:
    """Pack the documents' token ids into as few sequences as possible."""
    tokenizer_path = options.vocabulary or get_tokenizer_path(packing.TOKENIZER_FILE)
    return packing.pack_documents(
        rows, tokenizer_path, options.capacity, options.end_id
    )


_MODEL_OPTION = {
    "--model": {"help": "folder of the model, which is trained if it is not there yet"}
}
_VOCABULARY_OPTION = {
    "--vocabulary": {"help": "the tokenizer's file (default: in $TOKENIZER_DIR)"}
}
_COMMANDS = {
    fingerprints: {},
    languages: _MODEL_OPTION,
    toxicity: _MODEL_OPTION | {"--labels": {"help": "table of doc_id and toxic"}},
    near_duplicates: {
        "--words": {"type": int, "default": 5},
        "--threshold": {"type": float, "default": 0.8},
    },
    repeats: {"--window": {"type": int, "default": 200}},
    contamination: {
        "--benchmark": {"required": True, "help": "table of item_id and text"}
    },
    redact: {},
    chats: {},
    sample_pieces: _VOCABULARY_OPTION
    | {
        "--alpha": {"type": float, "default": 0.5},
        "--seed": {"type": int, "default": 0},
    },
    tokens: _VOCABULARY_OPTION
    | {"--end-id": {"type": int, "default": token_files.END_ID}},
    hard_negatives: {
        "--anchors": {"required": True, "help": "SQL condition that picks the anchors"},
        "--positives": {"type": int, "default": 5},
        "--negatives": {"type": int, "default": 3},
    },
    prefixes: {},
    pack: _VOCABULARY_OPTION
    | {
        "--capacity": {"type": int, "default": packing.CAPACITY},
        "--end-id": {"type": int, "default": packing.END_ID},
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m yardbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for handler, command_options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder for the result")
        for flag, settings in command_options.items():
            subparser.add_argument(flag, **settings)
        subparser.set_defaults(run=handler)
    options = parser.parse_args(argv)
    result = options.run(_read(options.input), options)
    if result is not None:
        result.write.parquet(options.output)
