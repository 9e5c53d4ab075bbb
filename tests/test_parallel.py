"""Concurrent fits: results keep submission order, nested calls still see the
session, and a failing call surfaces its exception."""

from __future__ import annotations

import pytest

from climhaz.operators.parallel import current_session, run_all


def test_results_keep_order_and_run_spark_jobs(spark):
    def count_below(n: int) -> int:
        return spark.range(100).filter(f"id < {n}").count()

    assert run_all(count_below, [5, 50, 1, 99, 0], parallelism=3) == [5, 50, 1, 99, 0]


def test_nested_workers_see_the_session(spark):
    def inner(x: int) -> bool:
        return current_session() is not None

    def outer(x: int) -> list[bool]:
        return run_all(inner, [1, 2, 3], parallelism=2)

    assert run_all(outer, [1, 2], parallelism=2) == [[True] * 3, [True] * 3]


def test_first_error_is_raised(spark):
    def boom(x: int) -> int:
        if x == 2:
            raise ValueError("two")
        return x

    with pytest.raises(ValueError, match="two"):
        run_all(boom, [1, 2, 3], parallelism=3)


def test_tuned_refit_matches_a_plain_fit(spark, sf001):
    """The refit handed back by the search equals fitting the kept setting on
    all training rows."""
    from pyspark.sql import functions as F

    from climhaz.operators import features as FE
    from climhaz.operators import models as MD
    from climhaz.plans.models import training_data

    data = training_data(spark, sf001, None, "refit_check")
    train = data.rows("heatwave", "train")
    folds = FE.expanding_folds(data.table.filter(F.col("split") == "train").select("date"))
    search = MD.tune(train, folds, "forest", MD.TARGETS["heatwave"], refit=True)
    plain = MD.fit(train, "forest", MD.TARGETS["heatwave"], search["best"])
    test = data.rows("heatwave", "test")
    a = MD.score(search["model"], test).select("cell_id", "date", F.col("p").alias("a"))
    b = MD.score(plain, test).select("cell_id", "date", F.col("p").alias("b"))
    assert a.join(b, ["cell_id", "date"]).filter(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0
