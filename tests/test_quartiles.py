import pytest
from pyspark.sql import functions as F

from creditloom.operators import ordered
from creditloom.operators.cleaning import Quartiles

QUANTILE_LEVELS = {"q1": 0.25, "q3": 0.75}


@pytest.fixture
def ranked_counts(monkeypatch) -> list[int]:
    """Record the number of distinct values sorted by each ungrouped ``running_totals`` call."""
    counts = []
    original_running_totals = ordered.running_totals

    def running_totals_spy(df, order, weights, by=()):
        if not by:
            counts.append(df.count())
        return original_running_totals(df, order, weights, by)

    monkeypatch.setattr(ordered, "running_totals", running_totals_spy)
    return counts


@pytest.mark.parametrize(
    "value",
    ["hash(id) / 7", "greatest(hash(id), 0)", "IF(id % 9 = 0, double('nan'), id)"],
)
def test_quartiles_of_large_input_are_exact_without_a_full_sort(
    spark, ranked_counts, value
):
    df = spark.range(120_003).selectExpr(f"{value} AS x")
    actual = Quartiles.of(df, F.col("x"))
    assert actual == Quartiles(
        *ordered.compute_exact_quantiles(df, F.col("x"), QUANTILE_LEVELS).first()
    )
    if "nan" not in value:
        assert ranked_counts[0] < 2500


def test_quartiles_are_exact_when_the_sketch_is_inaccurate(spark, monkeypatch):
    monkeypatch.setattr(
        F,
        "percentile_approx",
        lambda value, levels, accuracy: F.array(*[F.max(value)] * len(levels)),
    )
    assert Quartiles.of(spark.range(120_003), F.col("id")) == Quartiles(
        30_000.5, 90_001.5
    )
