"""Stored lists and scores: round trips, missing artifacts and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from cartwise.plans import evaluation, export, training
from cartwise.sources import store

from helpers import data_root


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_training_rerun_keeps_one_copy(spark, small, workdir):
    first = training.train_recommenders(spark, small, workdir).count()
    again = training.train_recommenders(spark, small, workdir).count()
    assert first == again
    assert store.read_pair_scores(spark, workdir).groupBy("model", "item_id", "recommended_id").count().filter(
        F.col("count") > 1
    ).count() == 0


def test_missing_model_fails(spark, small, workdir):
    training.train_recommenders(spark, small, workdir, models=("co",))
    with pytest.raises(store.MissingArtifact):
        evaluation.evaluate_stored(spark, workdir, small)
    with pytest.raises(store.MissingArtifact):
        export.export_from_store(spark, workdir, f"{workdir}/pub", model="cos")


def test_export_round_trip(spark, small, workdir):
    training.train_recommenders(spark, small, workdir, models=("co",))
    pub = export.export_from_store(spark, workdir, f"{workdir}/pub")
    direct = export.serving_table(spark, small)
    assert pub.exceptAll(direct).count() == 0 and direct.exceptAll(pub).count() == 0
    assert [f.dataType.simpleString() for f in pub.schema.fields] == ["int", "int", "int", "float"]


def test_ids_outside_int_fail_the_export(spark):
    from cartwise.operators.serving import serving_rows

    df = spark.createDataFrame([(2**31, 1, 1, 1.0)], "item_id long, recommended_id long, rank_item int, score double")
    with pytest.raises(Exception):
        serving_rows(df).collect()


def _save_orders(spark, folder, *orders):
    """Write accepted orders, given as lists of products, as the raw tables of a new folder."""
    from helpers import headers, raw_lines

    raw_lines(spark, [(n, p, 1, 1) for n, items in enumerate(orders) for p in items]).write.parquet(f"{folder}/order_product_lookup.parquet")
    headers(spark, [(n, 1, "wc-processing") for n in range(len(orders))]).write.parquet(f"{folder}/order_stats.parquet")
    return folder


def test_first_training_without_pairs_stores_empty_lists(spark, workdir):
    single = _save_orders(spark, f"{workdir}/in", [1], [2])
    assert training.train_recommenders(spark, single, f"{workdir}/out", models=("co", "pmi")).count() == 0
    assert export.export_recommendations(spark, single).filter("item_id > 0").count() == 0


def test_lost_pairs_replace_earlier_lists(spark, workdir):
    paired = _save_orders(spark, f"{workdir}/a", [1, 2], [1, 2], [3])
    single = _save_orders(spark, f"{workdir}/b", [1], [2])
    assert training.train_recommenders(spark, paired, f"{workdir}/out", models=("co",)).count() > 0
    assert training.train_recommenders(spark, single, f"{workdir}/out", models=("co",)).count() == 0


def test_a_write_that_stops_half_way_changes_nothing(spark, workdir):
    scores = spark.createDataFrame([("co", 1, 2, 1.0)], "model string, item_id long, recommended_id long, score float")
    store.write(workdir, {store.PAIR_SCORES: scores}, ("co",))
    broken = scores.withColumn("score", F.raise_error(F.lit("stopped")).cast("float"))
    with pytest.raises(Exception):
        store.write(workdir, {store.PAIR_SCORES: broken}, ("co",))
    assert store.read_pair_scores(spark, workdir, ("co",)).count() == 1
