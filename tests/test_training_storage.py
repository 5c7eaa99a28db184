from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from yardbook.models import linear
from yardbook.sources.scratch import staged


def test_flags_are_staged_compactly_with_high_cardinality_feature(
    spark, tmp_path, monkeypatch
):
    sizes = []

    @contextmanager
    def stage_and_record_sizes(df):
        with staged(df) as staged_df:
            sizes.extend(
                Path(urlparse(uri).path).stat().st_size
                for uri in staged_df.inputFiles()
            )
            yield staged_df

    def build_features():
        flags = {f"flag_{n}": F.hash("id", F.lit(n)) > 0 for n in range(12)}
        return {"x": F.sin("id"), **flags}

    monkeypatch.setattr(linear, "staged", stage_and_record_sizes)
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "2024 AS season", "id % 2 AS y"
    )
    linear.Regression(build_features, "y", "estimate").train(df, tmp_path)
    assert 0 < sum(sizes) < 12 * 20_000
