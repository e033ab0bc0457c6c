"""The learned sentiment scorer on held-out vendor scores."""

from __future__ import annotations

import os

from factorlake.plans import sentiment_model as SM
from factorlake.sources import tables


def test_held_out_sign_accuracy(spark):
    news = tables.news(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    row = SM.holdout_sign_accuracy(news, min_abs=0.3).first()
    assert row["articles"] > 0
    assert row["sign_accuracy"] >= 0.7


def test_gap_fill_scores_every_day_with_news(spark, small_dir):
    news = tables.news(spark, small_dir)
    filled = SM.sentiment_gap_fill(news)
    assert filled.count() > 0
    assert filled.where("score < -1 OR score > 1").count() == 0
    assert filled.where("score IS NULL").count() == 0
