"""Player ids across providers: the crosswalk, recovery of missing ids, and identity clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.person_names import canonical_name
from yardbook.operators.components import link_shared_keys
from yardbook.operators.joins import join_lookup
from yardbook.sources.schemas import PROVIDER_ID_COLUMNS
from yardbook.sources.scratch import materialize
from yardbook.sources.tables import read_table


def player_id_crosswalk(rosters: DataFrame) -> DataFrame:
    """Map each provider id to the player listed with it in the most seasons.

    A ``candidates`` count above one indicates an id shared by multiple players.
    """
    return (
        rosters.filter(F.col("gsis_id").isNotNull())
        .unpivot(
            ["gsis_id", "season"], list(PROVIDER_ID_COLUMNS), "provider", "provider_id"
        )
        .filter(F.col("provider_id") != "")
        .groupBy("provider", "provider_id", "gsis_id")
        .agg(F.count_distinct("season").alias("seasons"))
        .groupBy("provider", "provider_id")
        .agg(
            F.min_by("gsis_id", F.struct(-F.col("seasons"), "gsis_id")).alias(
                "gsis_id"
            ),
            F.max("seasons").alias("seasons"),
            F.count("*").alias("candidates"),
        )
    )


def repair_roster_ids(rosters: DataFrame) -> DataFrame:
    """Look up ids for roster entries without one, joining on canonical name and birth date.

    ``candidates`` counts the matching ids; ``gsis_id`` is filled in only if there is exactly one.
    """
    matchable_df = rosters.dropna(subset=["full_name", "birth_date"])
    has_id = F.col("gsis_id").isNotNull()
    name = canonical_name("full_name")
    id_lookup_df = (
        matchable_df.filter(has_id)
        .select("full_name", "birth_date", "gsis_id")
        .distinct()
        .withColumn("name", name)
        .groupBy("name", "birth_date")
        .agg(
            F.count_distinct("gsis_id").alias("candidates"),
            F.min("gsis_id").alias("gsis_id"),
        )
    )
    missing_id_df = (
        matchable_df.filter(~has_id)
        .select("season", "full_name", "birth_date")
        .distinct()
    )
    return join_lookup(
        missing_id_df.withColumn("name", name), id_lookup_df, ["name", "birth_date"]
    ).select(
        *missing_id_df.columns,
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("gsis_id")).alias("gsis_id"),
    )


def player_identity_clusters(rosters: DataFrame) -> DataFrame:
    """Group identifiers (``column:value``) into connected components via shared roster entries.

    Each cluster is labeled with its smallest identifier. A ``players`` count above one indicates
    that a placeholder or misassigned provider id has linked different people.
    """

    def build_identifier(column: str) -> Column:
        return F.when(F.col(column) != "", F.concat(F.lit(f"{column}:"), column))

    identifiers = F.array_compact(
        F.array(*map(build_identifier, ("gsis_id", *PROVIDER_ID_COLUMNS)))
    )
    # Represent each roster entry by its first identifier, with all of its identifiers as keys.
    memberships_df = materialize(
        rosters.select("gsis_id", *PROVIDER_ID_COLUMNS)
        .distinct()
        .select(identifiers.alias("identifiers"))
        .select(
            F.get("identifiers", 0).alias("member"),
            F.explode("identifiers").alias("key"),
        )
    )
    components_df = link_shared_keys(memberships_df).withColumnRenamed(
        "key", "identifier"
    )
    clusters_df = components_df.groupBy("component").agg(
        F.min("identifier").alias("cluster"),
        F.count("*").alias("cluster_size"),
        F.count_if(F.col("identifier").startswith("gsis_id:")).alias("players"),
    )
    return join_lookup(components_df, clusters_df, ["component"]).drop("component")


def query_player_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from provider ids to player ids."""
    return player_id_crosswalk(read_table(spark, data_dir, "rosters"))


def query_roster_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster entries missing a player id, with the recovered id where available."""
    return repair_roster_ids(read_table(spark, data_dir, "rosters"))


def query_player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identifier with its identity cluster."""
    return player_identity_clusters(read_table(spark, data_dir, "rosters"))
