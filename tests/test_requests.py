import pytest

from tests.support import data_dir, make_df, load, collect_sorted_tuples
from yardbook.operators.scope import InvalidRequest, SeasonRange, stored_season_types
from yardbook.plans.requests import resolve_request, validate_requests

REQUESTS_SCHEMA = (
    "request_id bigint, dataset string, args array<string>,"
    " env_seasons string, env_season_type string"
)
MALFORMED_SEASONS = [
    "2022:",
    ":2025",
    "1:2:3",
    "2022,2023",
    "abc",
    "",
    "2024.5",
    "2e3",
    " 2024",
    "2024\n",
]


@pytest.mark.parametrize(
    ("seasons", "years"),
    [
        (1999, [1999]),
        ("2022:2024", [2022, 2023, 2024]),
        ("2024:2022", [2022, 2023, 2024]),
    ],
)
def test_ranges_are_inclusive_in_either_direction(seasons, years):
    assert list(SeasonRange.of(seasons)) == years


@pytest.mark.parametrize("seasons", [*MALFORMED_SEASONS, "２０２４", "20245", "-1"])
def test_rejects_malformed_seasons(seasons):
    with pytest.raises(InvalidRequest):
        SeasonRange.of(seasons)


@pytest.mark.parametrize("season_type", ["reg", "POST+REG", "PRE", "", "REG "])
def test_rejects_unsupported_season_types(season_type):
    with pytest.raises(InvalidRequest):
        stored_season_types(season_type)


def test_precedence_is_env_then_last_flag_then_default():
    def resolve(args, env):
        request = resolve_request("weekly_stats", args, env)
        return str(request.seasons), request.season_type

    flags = ["--seasons=2001", "--verbose", "--seasons=2003:2002", "--season-type=POST"]
    assert resolve([], {}) == ("2025:2025", "REG")
    assert resolve(flags, {}) == ("2002:2003", "POST")
    assert resolve(flags, {"SEASONS": "1999", "SEASON_TYPE": "REG"}) == (
        "1999:1999",
        "REG",
    )


def test_validate_requests_matches_resolve_request(spark):
    rows = load(data_dir("sf0.001"), "export_requests")
    rows += [
        {"dataset": "season_stats", "args": [None, f"--seasons={seasons}"]}
        for seasons in MALFORMED_SEASONS
    ]
    rows += [{"dataset": "weekly_stats", "args": ["--seasons=0007:3", None]}]
    rows = [{**row, "request_id": request_id} for request_id, row in enumerate(rows)]

    def get_expected_result(row):
        settings = {
            "SEASONS": row.get("env_seasons"),
            "SEASON_TYPE": row.get("env_season_type"),
        }
        env = {name: value for name, value in settings.items() if value is not None}
        try:
            request = resolve_request(row["dataset"], row["args"] or [], env)
        except InvalidRequest as error:
            return error.verdict, None, None, None
        return "ok", request.seasons.first, request.seasons.last, request.season_type

    actual = collect_sorted_tuples(
        validate_requests(make_df(spark, rows, REQUESTS_SCHEMA))
    )
    assert actual == [(row["request_id"], *get_expected_result(row)) for row in rows]
