"""Reconcile stored exports with each other and with their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardbook.functions.names import export_name, export_season, quoted
from yardbook.operators.player_stats import SEASON_KEY
from yardbook.operators.scope import DEFAULT_SEASON_TYPE
from yardbook.plans.datasets import SEASON_STATS, WEEKLY_STATS
from yardbook.plans.requests import ExportRequest
from yardbook.sources.csv_format import MISSING
from yardbook.sources.export_folder import ExportFolder
from yardbook.sources.frames import create_local_dataframe, union_by_name
from yardbook.sources.season_folder import SeasonFolderFactory, SeasonFolder
from yardbook.sources.seasons import Source, open_source

_MEASURES = ("plays", "touchdowns")
_LEVELS = {"weekly": WEEKLY_STATS, "season": SEASON_STATS}


def reconcile_exports(
    spark: SparkSession,
    output: str,
    season_type: str = DEFAULT_SEASON_TYPE,
    kind: SeasonFolderFactory = ExportFolder,
) -> DataFrame:
    """Return players whose weekly stats under ``output`` do not sum to their season totals.

    Compares the stored CSV exports, not their source. A player missing from one dataset has null
    measures on that side.
    """
    schema = StructType.fromDDL(
        "season int, player_id string, plays bigint, touchdowns bigint"
    )
    weekly_df, season_df = (
        dataset.folder(spark, output, kind)
        .read_by_header(schema, season_type)
        .select(*SEASON_KEY, *_MEASURES, F.lit(level).alias("level"))
        for level, dataset in _LEVELS.items()
    )
    aggs = [
        F.sum(F.when(F.col("level") == level, F.col(measure))).alias(
            f"{level}_{measure}"
        )
        for measure in _MEASURES
        for level in _LEVELS
    ]
    weekly_sums, season_sums = (
        F.array(*(f"{level}_{m}" for m in _MEASURES)) for level in _LEVELS
    )
    return (
        weekly_df.union(season_df)
        .groupBy(*SEASON_KEY)
        .agg(*aggs)
        .filter(weekly_sums != season_sums)
    )


def diff_exports(
    old: SeasonFolder, new: SeasonFolder, schema: StructType | None = None
) -> DataFrame:
    """Return records that differ between two folders of a dataset, for review before publishing.

    Columns are matched by name and compared as strings unless listed in ``schema``. Row order is
    ignored. ``change`` is the record's count in ``new`` minus its count in ``old``, so an update
    appears as one -1 row and one +1 row.
    """
    combined_df = union_by_name(
        folder.read_by_header(schema)
        .drop("export_columns")
        .withColumn("change", F.lit(sign))
        for folder, sign in ((old, -1), (new, 1))
    )
    grouped = combined_df.groupBy(*map(quoted, combined_df.drop("change").columns))
    return grouped.agg(F.sum("change").alias("change")).filter(F.col("change") != 0)


def _normalize_missing_values(df: DataFrame) -> DataFrame:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.nullif(quoted(name), F.lit(MISSING)) for name in string_cols}
    )


def _compare_record_counts(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the expected (``due``) and ``stored`` counts per season and distinct record."""
    stored_df = stored_df.withColumn(
        "_season", export_season(F.substring_index("export_name", ".", 1))
    )
    expected_df = _normalize_missing_values(expected_df).withColumn(
        "_season", F.col("season").cast("int")
    )
    tagged_dfs = [
        expected_df.withColumn("_due", F.lit(True)),
        stored_df.drop("export_name", "export_columns").withColumn(
            "_due", F.lit(False)
        ),
    ]
    combined_df = union_by_name(tagged_dfs)
    counts_df = combined_df.groupBy(*map(quoted, combined_df.drop("_due").columns)).agg(
        F.count_if("_due").alias("_due"), F.count_if(~F.col("_due")).alias("_stored")
    )
    return counts_df.select("_season", "_due", "_stored").toDF(
        "season", "due", "stored"
    )


def audit_export(
    spark: SparkSession,
    request: ExportRequest,
    source: Source,
    output: str,
    kind: SeasonFolderFactory = ExportFolder,
) -> DataFrame:
    """Compare the records ``request`` would export now with those in ``output``, on all columns.

    Returns one row per season with expected records. ``verdict`` is ``missing`` if there is no
    completed export, ``stale`` if it has outdated or extra records, and ``current`` otherwise.
    """
    dataset = request.dataset
    folder = request.dataset.folder(spark, output, kind)
    reader = open_source(spark, source)
    count_dfs = [
        create_local_dataframe(spark, [], "season int, due bigint, stored bigint")
    ]
    for batch in reader.batches(list(request.seasons)):
        expected_df = dataset.lines(reader.load(batch), request.season_type)
        names = {
            export_name(folder.prefix, season, request.season_type) for season in batch
        }
        count_dfs.append(
            _compare_record_counts(
                expected_df, folder.read_by_header(expected_df.schema, among=names)
            )
        )

    names = [
        export_name(folder.prefix, season, request.season_type)
        for season in request.seasons
    ]
    locations_df = (
        folder.sizes()
        .filter(F.col("export_name").isin(names))
        .select("season", "location")
    )
    is_stale = (F.col("outdated_records") > 0) | (
        F.col("stored_records") > F.col("due_records")
    )
    verdict = F.when(F.col("location").isNull(), "missing").when(is_stale, "stale")
    season_counts_df = (
        union_by_name(count_dfs)
        .groupBy(F.lit(dataset.name).alias("dataset"), "season")
        .agg(
            F.sum("due").alias("due_records"),
            F.sum("stored").alias("stored_records"),
            F.sum(F.greatest(F.col("due") - F.col("stored"), F.lit(0))).alias(
                "outdated_records"
            ),
        )
        .filter(F.col("due_records") > 0)
    )
    return season_counts_df.join(locations_df, "season", "left").select(
        *season_counts_df.columns,
        verdict.otherwise("current").alias("verdict"),
        "location",
    )
