"""Record linkage for roster entries with missing ids, name variants and incorrect birth dates.

Entries are never compared pairwise. Each generates several match keys, designed so that any single
kind of error leaves at least one intact, and entries are matched by grouping on those keys.

* Strong keys are the player id, and a provider id combined with the surname and initial. The name
  prevents false matches on an id that was copied from another player or shifted by a row. Strong
  keys link transitively and can reveal that one person was issued two player ids.
* Weak keys combine name, birth date and background attributes. People with the same name may share
  one, so they only link entries that still have no id, and only if they match a single person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.person_names import tokenize_name
from yardbook.operators.components import link_shared_keys
from yardbook.operators.joins import join_lookup
from yardbook.operators.ranking import keep_min_by
from yardbook.sources.csv_format import MISSING
from yardbook.sources.schemas import PROVIDER_ID_COLUMNS, ROSTER_COLUMNS
from yardbook.sources.scratch import materialize
from yardbook.sources.tables import read_table

# Match rules, ordered from strongest to weakest.
MATCH_RULES = (
    "provider_id",
    "name_birth_college",
    "name_birth_date",
    "name_near_birth_date",
    "name_college_rookie_year",
    "initial_birth_date",
    "name_team_jersey",
)
_STRONG_MATCH_RANK = 0
_PLAYER_ID_PREFIX = "id:"


def _member_id() -> Column:
    """Build the linkage node id from the player id, or else a row hash. Player ids sort first."""
    row_hash = F.md5(F.to_json(F.struct(*ROSTER_COLUMNS)))
    return F.coalesce(
        F.concat(F.lit(_PLAYER_ID_PREFIX), "gsis_id"),
        F.concat(F.lit("unknown:"), row_hash),
    )


def _null_if_missing(column: str) -> Column:
    return F.when(~F.trim(column).isin("", MISSING), F.trim(column))


def _normalize_provider_id(column: str) -> Column:
    """Strip leading zeros from the id; the placeholder ``0`` becomes null."""
    return F.nullif(F.ltrim(_null_if_missing(column), F.lit("0")), F.lit(""))


def _build_member_attributes(rosters: DataFrame) -> DataFrame:
    """Return normalized member attributes, with one row per ``given`` name, initial or nickname."""
    name_columns = ("full_name", "first_name", "last_name", "football_name")
    attributes_df = rosters.select(
        _member_id().alias("member"),
        *("birth_date", "position", "team", "jersey_number"),
        F.lower(_null_if_missing("college")).alias("college"),
        (F.col("season").cast("bigint") - F.col("years_exp")).alias("rookie_year"),
        *(_null_if_missing(name).alias(name) for name in name_columns),
        *(_normalize_provider_id(name).alias(name) for name in PROVIDER_ID_COLUMNS),
    )
    full_name = F.when(F.size("full_name") > 1, F.col("full_name"))
    given_names = F.array(
        F.get("first_name", 0), F.get(full_name, 0), F.get("football_name", 0)
    )
    surname = F.coalesce(
        *(F.try_element_at(tokens, F.lit(-1)) for tokens in ("last_name", full_name))
    )
    return (
        attributes_df.distinct()
        .withColumns({name: tokenize_name(name) for name in name_columns})
        .withColumn("surname", surname)
        .withColumn("given", F.explode_outer(F.array_distinct(given_names)))
    )


def _build_match_keys(rosters: DataFrame) -> DataFrame:
    """Return distinct ``member``, ``key`` and ``strength`` (index in :data:`MATCH_RULES`) rows."""
    initial = F.substring("given", 1, 1)
    given_name = F.when(F.length("given") > 1, F.col("given"))
    birth_date = F.col("birth_date")
    college = F.col("college")
    key_specs = [
        *(
            ("provider_id", [initial, F.lit(id_), F.col(id_)])
            for id_ in PROVIDER_ID_COLUMNS
        ),
        ("name_birth_college", [given_name, birth_date, college]),
        ("name_birth_date", [given_name, birth_date]),
        # Birth dates that are a year apart share one of these keys.
        *(
            ("name_near_birth_date", [given_name, F.date_add(birth_date, days)])
            for days in (0, 365, 366)
        ),
        ("name_college_rookie_year", [given_name, college, F.col("rookie_year")]),
        ("initial_birth_date", [initial, birth_date, F.col("position")]),
        ("name_team_jersey", [initial, F.col("team"), F.col("jersey_number")]),
    ]

    def build_key(rule: str, parts: list[Column]) -> Column:
        """Build a match key from the surname and ``parts``; it is null if any of them is null."""
        rank = F.lit(MATCH_RULES.index(rule))
        separator = F.lit("|")
        string_parts = [
            part.cast("string") for part in (rank, F.col("surname"), *parts)
        ]
        key = F.concat(
            *(token for value in string_parts for token in (value, separator))
        )
        return F.struct(key.alias("key"), rank.alias("strength"))

    member_key = F.struct(
        F.col("member").alias("key"), F.lit(_STRONG_MATCH_RANK).alias("strength")
    )
    return (
        _build_member_attributes(rosters)
        .select(
            "member",
            F.array(member_key, *(build_key(*spec) for spec in key_specs)).alias(
                "keys"
            ),
        )
        .select("member", F.inline("keys"))
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def _cluster_by_strong_keys(keys_df: DataFrame) -> DataFrame:
    """Map each ``member`` to a ``person``: the smallest member connected to it by strong keys."""
    components_df = link_shared_keys(
        keys_df.filter(F.col("strength") == _STRONG_MATCH_RANK)
    )
    members_df = keys_df.filter(F.col("key") == F.col("member")).join(
        components_df, "key"
    )
    people_df = members_df.groupBy("component").agg(F.min("member").alias("person"))
    return join_lookup(members_df, people_df, ["component"]).select("member", "person")


def _find_weak_matches(keys_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Find a ``match`` for each person without an id, using their strongest unambiguous key.

    If no identified person matches, those sharing a name and birth date are matched to each other.
    """
    has_id = F.col("person").startswith(_PLAYER_ID_PREFIX)
    weak_keys_df = keys_df.filter(F.col("strength") != _STRONG_MATCH_RANK).join(
        people_df, "member"
    )
    key_matches_df = weak_keys_df.groupBy("key").agg(
        F.min(F.when(has_id, F.col("person"))).alias("first_identified"),
        F.max(F.when(has_id, F.col("person"))).alias("last_identified"),
        F.min("person").alias("match"),
    )
    no_id_match = F.col("first_identified").isNull()
    is_eligible = (F.col("first_identified") == F.col("last_identified")) | (
        no_id_match & (F.col("strength") == MATCH_RULES.index("name_birth_date"))
    )
    candidates_df = join_lookup(
        weak_keys_df.filter(~has_id), key_matches_df, ["key"]
    ).filter(is_eligible)
    candidates_df = candidates_df.select(
        "person", no_id_match.alias("unclaimed"), "strength", "match"
    )
    return keep_min_by(
        candidates_df, ["person"], ["unclaimed", "strength", "match"]
    ).drop("unclaimed")


def link_roster_entries(
    rosters: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each roster entry with its ``person_id`` and the rule it was ``linked_by``.

    Only ``columns`` are selected (all by default). Entries with the same member id and selected
    values are deduplicated, with the row count in ``copies``.

    ``person_id`` is the person's smallest player id, or ``unknown:<digest>`` if they have none.
    ``linked_by`` is ``gsis_id`` for entries with that id, one of :data:`MATCH_RULES` for the
    others, and ``none`` for the entry whose hash is used as an unidentified person's id.
    """
    keys_df = materialize(_build_match_keys(rosters))
    people_df = materialize(_cluster_by_strong_keys(keys_df))
    person = F.coalesce("match", "person")
    weak_rule = F.get(
        F.lit(list(MATCH_RULES)), F.when(person != F.col("person"), F.col("strength"))
    )
    linked_by = (
        F.when(
            person != F.col("member"),
            F.coalesce(weak_rule, F.lit(MATCH_RULES[_STRONG_MATCH_RANK])),
        )
        .when(person.startswith(_PLAYER_ID_PREFIX), "gsis_id")
        .otherwise("none")
    )
    links_df = join_lookup(
        people_df, _find_weak_matches(keys_df, people_df), ["person"]
    ).select(
        "member",
        F.regexp_replace(person, f"^{_PLAYER_ID_PREFIX}", "").alias("person_id"),
        linked_by.alias("linked_by"),
    )
    grouped_entries = rosters.groupBy(
        *(columns or rosters.columns), _member_id().alias("member")
    )
    return join_lookup(
        grouped_entries.agg(F.count("*").alias("copies")), links_df, ["member"]
    ).drop("member")


def query_roster_fuzzy_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster entry with its resolved person id."""
    entry_columns = ("season", "team", "full_name", "birth_date", "gsis_id")
    return link_roster_entries(read_table(spark, data_dir, "rosters"), entry_columns)
