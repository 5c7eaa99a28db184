"""Export requests, resolved from CLI flags, environment overrides and defaults.

The validation rules have two implementations that share the same constants:
:func:`resolve_request` validates one call, and :func:`validate_requests` a table of logged calls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators.scope import (
    DEFAULT_SEASON_TYPE,
    DEFAULT_SEASONS,
    SEASON_TYPES,
    SEASONS_PATTERN,
    InvalidRequest,
    SeasonRange,
    Seasons,
    stored_season_types,
)
from yardbook.plans.datasets import DATASETS, Dataset
from yardbook.sources.tables import read_table


class Setting(NamedTuple):
    """A setting resolved by precedence: environment variable, last matching flag, then default."""

    variable: str
    flag: str
    default: str

    def value(self, args: Sequence[str | None], environment: Mapping[str, str]) -> str:
        flag_values = [
            arg.removeprefix(self.flag)
            for arg in args
            if arg and arg.startswith(self.flag)
        ]
        return environment.get(
            self.variable, flag_values[-1] if flag_values else self.default
        )

    def column(self, args_col: str, override_col: str) -> Column:
        last_flag = F.try_element_at(
            F.filter(args_col, lambda arg: arg.startswith(self.flag)), F.lit(-1)
        )
        return F.coalesce(
            override_col,
            F.substr(last_flag, F.lit(len(self.flag) + 1)),
            F.lit(self.default),
        )


SEASONS_SETTING = Setting("SEASONS", "--seasons=", DEFAULT_SEASONS)
SEASON_TYPE_SETTING = Setting("SEASON_TYPE", "--season-type=", DEFAULT_SEASON_TYPE)


@dataclass(frozen=True)
class ExportRequest:
    """A validated request. ``season_type`` is None if it does not apply to the dataset."""

    dataset: Dataset
    seasons: SeasonRange
    season_type: str | None

    @classmethod
    def of(
        cls,
        dataset: Dataset,
        seasons: Seasons = DEFAULT_SEASONS,
        season_type: str = DEFAULT_SEASON_TYPE,
    ) -> ExportRequest:
        """Validate the seasons, then the season type; raises :class:`InvalidRequest` on failure."""
        season_range = SeasonRange.of(seasons)
        if not dataset.by_season_type:
            return cls(dataset, season_range, None)
        stored_season_types(season_type)
        return cls(dataset, season_range, season_type)


def resolve_request(
    dataset: str,
    args: Sequence[str | None],
    environment: Mapping[str, str],
    datasets: Mapping[str, Dataset] = DATASETS,
) -> ExportRequest:
    """Build a request from CLI arguments and the environment. Unknown arguments are ignored."""
    if dataset not in datasets:
        raise InvalidRequest(
            "bad_dataset",
            f"dataset must be one of {', '.join(datasets)}, not {dataset!r}",
        )
    return ExportRequest.of(
        datasets[dataset],
        SEASONS_SETTING.value(args, environment),
        SEASON_TYPE_SETTING.value(args, environment),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each logged request's ``verdict`` and, if ``ok``, its season range and type."""
    seasons = SEASONS_SETTING.column("args", "env_seasons")
    season_type = SEASON_TYPE_SETTING.column("args", "env_season_type")
    dataset = F.col("dataset")
    uses_season_type = dataset.isin(
        *(name for name, spec in DATASETS.items() if spec.by_season_type)
    )
    verdict = (
        F.when(~dataset.isin(*DATASETS), "bad_dataset")
        .when(~seasons.rlike(rf"\A{SEASONS_PATTERN}\z"), "bad_seasons")
        .when(uses_season_type & ~season_type.isin(*SEASON_TYPES), "bad_type")
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    years = F.split(F.when(is_valid, seasons), ":").cast("array<int>")
    return requests.withColumn("verdict", verdict).select(
        "request_id",
        "verdict",
        F.array_min(years).alias("first_season"),
        F.array_max(years).alias("last_season"),
        F.when(is_valid & uses_season_type, season_type).alias("season_type"),
    )


def query_export_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every logged export request."""
    return validate_requests(read_table(spark, data_dir, "export_requests"))
