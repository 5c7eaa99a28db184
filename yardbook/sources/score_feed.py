"""Parse, deduplicate and quarantine raw JSON messages from the live-score feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.times import DAY, time_bucket
from yardbook.operators.ranking import keep_max_by
from yardbook.sources.stored_table import LoadBatch, StoredTable

SCORE_FIELDS = ("game_id", "revision", "state", "home_score", "away_score")

# Text fields are read as variants because a string field would also accept a number or an object.
_PAYLOAD_SCHEMA = (
    "array<struct<game_id:variant, state:variant,"
    " revision:int, home_score:int, away_score:int, _end:bigint>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the :data:`SCORE_FIELDS` columns and add a ``valid`` flag.

    A message is valid if its payload is exactly one JSON object whose ``game_id`` and ``state``
    are strings and whose revision and scores are 32-bit integers. Other fields are ignored.
    """
    # Spark stops parsing after the first JSON value and ignores trailing content. To detect this,
    # append a sentinel that is only parsed as the second element if nothing trails the value.
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"_end":'), sentinel.cast("string"), F.lit("}]")
    )
    message = F.get("_parsed", 0)
    parsed_sentinel = F.get("_parsed", 1)["_end"]

    def get_string_field(name: str) -> Column:
        return F.when(
            F.schema_of_variant(message[name]) == "STRING", message[name].cast("string")
        )

    fields = {name: message[name] for name in SCORE_FIELDS}
    fields.update(game_id=get_string_field("game_id"), state=get_string_field("state"))
    is_valid = parsed_sentinel.eqNullSafe(sentinel)
    for name in SCORE_FIELDS:
        is_valid &= F.col(name).isNotNull()
    # explode() blocks predicate pushdown, which would duplicate the JSON parsing in later filters.
    parsed = F.explode(
        F.array(F.from_json(wrapped, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    parsed_df = feed.withColumn("_parsed", parsed).withColumns(fields)
    return parsed_df.withColumn("valid", is_valid).drop("_parsed")


def latest_per_game(messages: DataFrame) -> DataFrame:
    """Return the highest-revision row for each game, breaking ties by highest message ID."""
    return keep_max_by(messages, ["game_id"], ["revision", "message_id"])


def received_period() -> Column:
    """Return the week a message was received, for partitioning since messages have no season."""
    return time_bucket("received_at", 7 * DAY)


def quarantine_messages(
    table: StoredTable,
    messages: DataFrame,
    reason: Column,
    batch: LoadBatch | None = None,
) -> None:
    """Quarantine messages with a non-null ``reason``, deduplicated and partitioned by period."""
    rejected_df = (
        messages.select("message_id", "received_at", "payload", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .withColumn("period", received_period())
    )
    table.merge(rejected_df, lambda df: df.distinct(), batch)
