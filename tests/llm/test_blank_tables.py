"""Tables with only null ids and null or empty text still produce one defined result per row."""

import pytest

from tests.llm.texts import documents
from tests.support import make_df, collect_sorted_tuples
from yardbook.llm.corpus import get_tokenizer_path
from yardbook.llm.decontamination import find_contamination
from yardbook.llm.jaccard_join import jaccard_classes
from yardbook.llm.pieces import MODEL_FILE, PieceModel
from yardbook.llm.repeats import remove_repeats
from yardbook.llm.secret_scan import calibrate_scanner
from yardbook.llm.token_files import TOKENIZER_FILE, read_token_files, write_token_files


@pytest.fixture
def blank(spark):
    return documents(spark, [(None, None), (None, ""), (None, None)])


def test_blank_rows_are_not_treated_as_duplicates(blank):
    assert collect_sorted_tuples(jaccard_classes(blank)) == [(None, None, 0)] * 3
    assert remove_repeats(blank).collect() == [(None, 0, [], b"")] * 3


def test_blank_rows_have_no_contamination_or_secrets(spark, blank):
    benchmark_df = make_df(
        spark, [{"item_id": 1, "text": "word"}], "item_id bigint, text string"
    )
    assert find_contamination(blank, benchmark_df).collect() == [(None, False, [])] * 3
    assert blank.select(calibrate_scanner(blank).find()).collect() == [([],)] * 3


def test_blank_rows_encode_to_no_pieces_and_only_eos_token(spark, blank, tmp_path):
    model = PieceModel(get_tokenizer_path(MODEL_FILE))
    encoded_df = blank.select(model.encode("text", "doc_id").alias("ids"))
    assert encoded_df.select("ids", model.decode("ids")).collect() == [([], "")] * 3

    write_token_files(blank, str(tmp_path), get_tokenizer_path(TOKENIZER_FILE))
    token_spans = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens"
    )
    assert token_spans == [(0, 1), (1, 1), (2, 1)]
