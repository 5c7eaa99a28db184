import csv
import io
import random
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    find_connected_components,
    data_dir,
    collect_dicts,
    make_df,
    load,
    collect_sorted_tuples,
)
from yardbook.functions.csv_text import split_fields, split_records
from yardbook.rosters.archive import (
    export_archive,
    ingest_archive,
    query_roster_archive_backfill,
    query_roster_csv_scan,
    read_archive,
    detect_schema_drift,
)
from yardbook.rosters.identity import query_player_identity_clusters, repair_roster_ids
from yardbook.rosters.linkage import link_roster_entries, query_roster_fuzzy_linkage
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.schemas import PROVIDER_ID_COLUMNS, ROSTER_COLUMNS, ROSTER_EXPORT
from yardbook.sources.tables import read_table

ARCHIVE_SCHEMA = "file_id bigint, season int, content string"


def parse_csv(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def make_csv_text(*records, columns=ROSTER_COLUMNS):
    buffer = io.StringIO()
    rows = [[record.get(name, "NA") for name in columns] for record in records]
    csv.writer(buffer).writerows([columns, *rows])
    return buffer.getvalue()


def make_archive_df(spark, *seasons_and_contents):
    return create_local_dataframe(
        spark,
        [(i, *file) for i, file in enumerate(seasons_and_contents)],
        ARCHIVE_SCHEMA,
    )


def test_csv_parsing_matches_stdlib(spark):
    rng = random.Random(1)
    tokens = ['"', '""', ",", "\n", "\r\n", "a", " ", "é", "\\"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(2000)]
    texts.append('"' + 'x""\n' * 20_000 + '",' + "y," * 20_000)
    df = create_local_dataframe(spark, zip(texts), "text string")
    parsed_df = df.select("text", F.transform(split_records("text"), split_fields))
    for text, records in parsed_df.collect():
        assert records == parse_csv(text)


def test_archive_scan_matches_python_reference(spark):
    def cast_value(field, text):
        convert = {"integer": int, "date": date.fromisoformat}.get(
            field.dataType.typeName(), str
        )
        return None if text in ("", "NA") else convert(text)

    expected = []
    for file in load(data_dir("sf0.01"), "roster_files"):
        header, *records = parse_csv(file["content"])
        for record in records:
            try:
                raw_values = dict(zip(header, record, strict=True))
                values = {
                    field.name: cast_value(field, raw_values[field.name])
                    for field in ROSTER_EXPORT
                }
            except (KeyError, ValueError):
                continue
            expected.append({"file_id": file["file_id"], **values})

    actual_df = query_roster_csv_scan(spark, data_dir("sf0.01"))
    assert actual_df.columns == ["file_id", *ROSTER_COLUMNS]
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))


def test_bad_files_and_records_are_quarantined_with_a_reason(spark, tmp_path):
    bad_records = [
        {"weight": text} for text in ("1.0", " 1", "+1", "2147483648", "1\n")
    ]
    bad_records += [
        {"birth_date": text} for text in ("2001-02-29", "2001-2-3", "2001-02-03 ")
    ]
    valid_record = {
        "season": "1999",
        "weight": "-007",
        "espn_id": "007",
        "team": "",
        "college": " NA",
    }
    # Synthetic corruption: a short record, an unclosed quote, and missing or duplicate columns.
    archive_df = make_archive_df(
        spark,
        (
            2010,
            make_csv_text(valid_record, *bad_records)
            + "2010,short\n"
            + "," * 29
            + '"cut off',
        ),
        (2010, make_csv_text({}, columns=ROSTER_COLUMNS[1:])),
        (2010, make_csv_text({}, columns=[*ROSTER_COLUMNS, "team"])),
        (2010, make_csv_text()),
        (2011, ""),
    )
    table = ingest_archive(archive_df, tmp_path)

    assert collect_sorted_tuples(table.clean(), *valid_record) == [
        (1999, -7, "007", None, " NA")
    ]
    assert Counter(collect_sorted_tuples(table.quarantine(), "file_id", "reason")) == {
        (0, "bad value in weight"): 5,
        (0, "bad value in birth_date"): 3,
        (0, "wrong number of fields"): 1,
        (0, "unclosed quote"): 1,
        (1, "missing columns: season"): 1,
        (2, "repeated columns: team"): 1,
        (4, f"missing columns: {', '.join(ROSTER_COLUMNS)}"): 1,
    }


def test_archive_export_fails_only_corrupt_seasons(spark, tmp_path):
    contents = {
        "a_2010.csv": make_csv_text(
            {"season": "oops", "weight": "heavy"}, columns=ROSTER_COLUMNS[::-1]
        ),
        "b_2010.csv": "a,header,without,records\n",
        "a_2011.csv": make_csv_text({}),
        "b_2011.csv": make_csv_text({}) + "2011,short",
        "a_2012.csv": make_csv_text(),
    }
    (tmp_path / "archive").mkdir()
    for name, content in contents.items():
        (tmp_path / "archive" / name).write_text(content)
    run = export_archive(
        read_archive(spark, str(tmp_path / "archive")), tmp_path, "2010:2012"
    )

    statuses = [(outcome.status, outcome.records) for outcome in run.outcomes()]
    assert statuses == [("written", 1), ("failed", 0), ("empty", 0)]
    exported_df = run.folder.read_by_header()
    assert exported_df.columns[1:-1] == list(ROSTER_COLUMNS)
    assert collect_sorted_tuples(exported_df, "export_name", "season", "weight") == [
        ("roster_data_2010.csv", "oops", "heavy")
    ]


def test_archive_export_status_matches_python_reference(spark):
    record_counts, corrupt_seasons = Counter(), set()
    for file in load(data_dir("sf0.01"), "roster_files"):
        header, *records = parse_csv(file["content"])
        record_counts[file["season"]] += len(records)
        if any(
            len(row) != len(header) or set(ROSTER_COLUMNS) - set(header)
            for row in records
        ):
            corrupt_seasons.add(file["season"])

    status_rows = collect_dicts(
        query_roster_archive_backfill(spark, data_dir("sf0.01"))
    )
    assert {row["season"] for row in status_rows if row["error"]} == corrupt_seasons
    for row in status_rows:
        assert row["records"] == (
            0 if row["season"] in corrupt_seasons else record_counts[row["season"]]
        )


def test_schema_drift_handles_quoted_duplicate_and_empty_headers(spark):
    quoted_header = ",".join(
        f'"{name}"' for name in [*ROSTER_COLUMNS[1:], "locker", "locker"]
    )
    drift = collect_sorted_tuples(
        detect_schema_drift(
            make_archive_df(spark, (2010, quoted_header + "\r\n"), (2011, "\nseason"))
        )
    )
    assert drift[:2] == [
        (2010, "locker", "extra", 1, 1),
        (2010, "season", "missing", 1, 1),
    ]
    assert drift[2:] == [
        (2011, name, "missing", 1, 1) for name in sorted(ROSTER_COLUMNS)
    ]


def make_roster_entry(name, gsis_id=None, born=date(1999, 5, 1), **overrides):
    """Build a roster entry for a fictional player."""
    return {
        "season": 2024,
        "full_name": name,
        "gsis_id": gsis_id,
        "birth_date": born,
        **overrides,
    }


def test_id_repair_ignores_case_spacing_and_unicode_form_but_not_accents(spark):
    with_ids = [
        make_roster_entry("René Oak", "p1"),
        make_roster_entry("Al Elm", "p2"),
        make_roster_entry("al elm", "p3"),
    ]
    without_ids = [
        make_roster_entry(" RENÉ  OAK "),
        make_roster_entry("Al Elm"),
        make_roster_entry("Rene Oak"),
    ]
    repaired_df = repair_roster_ids(
        make_df(spark, with_ids + without_ids, ROSTER_EXPORT)
    )
    assert [row[3:] for row in collect_sorted_tuples(repaired_df)] == [
        (1, "p1"),
        (2, None),
        (0, None),
    ]


def test_identity_clusters_match_reference_connected_components(spark, rough_dir):
    linked_ids = [
        [
            f"{column}:{row[column]}"
            for column in ("gsis_id", *PROVIDER_ID_COLUMNS)
            if row[column]
        ]
        for row in load(rough_dir, "rosters")
    ]
    expected = []
    for component in find_connected_components(linked_ids):
        player_count = sum(node.startswith("gsis_id:") for node in component)
        expected += [
            (node, component[0], len(component), player_count) for node in component
        ]
    assert collect_sorted_tuples(
        query_player_identity_clusters(spark, rough_dir)
    ) == sorted(expected)


def test_linkage_reports_match_rule_and_separates_same_name_players(spark):
    cases = [
        (
            make_roster_entry("René Oak", "p1", espn_id="0042", pff_id="0"),
            "p1",
            "gsis_id",
        ),
        (make_roster_entry("Rene Oak", "p9", espn_id="42"), "p1", "provider_id"),
        (make_roster_entry(" RENE OAK Jr."), "p1", "name_birth_date"),
        (
            make_roster_entry("René Oak", born=date(2000, 5, 1)),
            "p1",
            "name_near_birth_date",
        ),
        (
            make_roster_entry("Ida Fir", "p2", espn_id="42", position="K"),
            "p2",
            "gsis_id",
        ),
        (make_roster_entry("I. Fir", position="K"), "p2", "initial_birth_date"),
        (
            make_roster_entry("Rob Oak", "p3", born=date(1990, 1, 1), pff_id="0"),
            "p3",
            "gsis_id",
        ),
        (make_roster_entry("Al Elm", "p4", college="North"), "p4", "gsis_id"),
        (make_roster_entry("Al Elm", "p5", college="South"), "p5", "gsis_id"),
        (make_roster_entry("Al Elm", college="South"), "p5", "name_birth_college"),
        (make_roster_entry("Al Elm"), "unknown", "none"),
        (make_roster_entry(None, born=None), "unknown", "none"),
    ]
    rows = [{**case[0], "week": i} for i, case in enumerate(cases)]
    linked_df = link_roster_entries(make_df(spark, rows, ROSTER_EXPORT))
    actual = collect_sorted_tuples(linked_df, "week", "person_id", "linked_by")
    assert [(person_id.partition(":")[0], rule) for _, person_id, rule in actual] == [
        c[1:] for c in cases
    ]


def test_linkage_recovers_held_out_ids(spark):
    id_columns = ("gsis_id", *PROVIDER_ID_COLUMNS)
    rosters_df = read_table(spark, data_dir("sf0.01"), "rosters").withColumn(
        "truth", F.col("gsis_id")
    )
    is_held_out = F.pmod(F.xxhash64("season", "truth"), F.lit(8)) == 0
    masked_df = rosters_df.withColumns(
        {name: F.when(~is_held_out, F.col(name)) for name in id_columns}
    )
    entry_counts = collect_sorted_tuples(
        link_roster_entries(masked_df), "gsis_id", "truth", "person_id", "copies"
    )
    linked_entries = [entry for *entry, copies in entry_counts for _ in range(copies)]
    assert len(linked_entries) == rosters_df.count()

    person_by_gsis_id = {
        gsis_id: person_id for gsis_id, _, person_id in linked_entries if gsis_id
    }
    predictions = [
        (person_id, person_by_gsis_id[true_id])
        for gsis_id, true_id, person_id in linked_entries
        if not gsis_id and true_id in person_by_gsis_id
    ]
    is_correct = [
        actual == expected
        for actual, expected in predictions
        if not actual.startswith("unknown")
    ]
    assert len(predictions) > 400
    assert sum(is_correct) / len(is_correct) > 0.99
    assert sum(is_correct) / len(predictions) > 0.98


def test_linkage_query_preserves_entries_and_maps_each_id_to_one_person(spark):
    linked_pdf = query_roster_fuzzy_linkage(spark, data_dir("sf0.001")).toPandas()
    assert (
        linked_pdf.copies.sum()
        == read_table(spark, data_dir("sf0.001"), "rosters").count()
    )
    assert linked_pdf.person_id.notna().all()
    assert linked_pdf.groupby("gsis_id").person_id.nunique().max() == 1
    assert (
        linked_pdf[linked_pdf.gsis_id.isna()].person_id.isin(linked_pdf.gsis_id).mean()
        > 0.7
    )
