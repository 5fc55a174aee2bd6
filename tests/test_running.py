import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, physical_plan
from tickvol.frames import create_local_df
from tickvol.functions.aggregates import Aggregate, Frame, Sum
from tickvol.functions.times import HOUR, period_start
from tickvol.operators import running
from tickvol.sources.tables import load

ORDER = ["position", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: most rows share one key, and about half share one position."""
    rng = random.Random(0)
    data = (
        (
            rng.choice("hhhhhab"),
            rng.choice([7, rng.randrange(40)]),
            n,
            rng.choice([None, 1e6 + n]),
        )
        for n in range(2000)
    )
    return create_local_df(
        spark, data, "key string, position bigint, id bigint, value double"
    )


@pytest.mark.parametrize("frame", Frame)
def test_slices_do_not_change_running_aggregates(rows, frame):
    aggregate_classes = Aggregate.__subclasses__()
    aggregates = {cls.__name__: cls("value") for cls in aggregate_classes}
    if frame is Frame.BEFORE_TIES:
        del aggregates["Last"]

    def compute(slices):
        result = running.with_running_aggregates(
            rows, ["key"], ORDER, aggregates, frame, slices
        )
        return result.select("*", "Moments.*").drop("Moments")

    assert_same_rows(compute(running.balanced_slices(rows, ORDER)), compute([]))


def test_rows_and_slice_summaries_reuse_input_exchange(spark, sample_dir):
    scrapes = load(spark, sample_dir, "metric_scrapes").select(
        "instance_name", "ts", "up"
    )
    hourly_slices = [period_start("ts", HOUR)]
    result = running.with_running_aggregates(
        scrapes.distinct(),
        ["instance_name"],
        ["ts"],
        {"ups": Sum("up")},
        slices=hourly_slices,
    )
    result.collect()
    assert "ReusedExchange" in physical_plan(result)


def test_slices_stay_balanced_on_skewed_data(rows):
    sizes = rows.groupBy(*running.balanced_slices(rows, ORDER)).count()
    assert sizes.agg(F.max("count")).first()[0] < rows.count() / 8
