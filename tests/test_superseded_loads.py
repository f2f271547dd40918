"""Superseded loads are pruned before full rows are shuffled. All grades are synthetic."""

import random

import pytest

from gradeflow.operators.joins import MAX_BROADCAST_BYTES, is_small
from gradeflow.operators.upsert import ITEM_ORDER, last_writes
from gradeflow.schemas import ASSESSMENT_KEY, FEED_ITEMS
from gradeflow.session import settings
from gradeflow.sources.feed import get_latest_items, cast_items
from gradeflow.sources.workspace import materialize
from tests.support import make_df, item, count_shuffled_rows, values


def test_most_superseded_items_are_pruned_before_shuffle(spark):
    items = [
        item(
            load_id, str(load_id // 20), id_aluno=load_id % 20, pos=pos, prova=f"P{pos}"
        )
        for load_id in range(200)
        for pos in range(10)
    ]
    items_df = materialize(make_df(spark, FEED_ITEMS, items))
    with settings(spark, {MAX_BROADCAST_BYTES: 200}):
        latest_df = get_latest_items(items_df, ASSESSMENT_KEY)
        assert 200 <= count_shuffled_rows([latest_df]) < 400
    assert values(latest_df, "nota_obtida") == [(9,)] * 200


@pytest.mark.parametrize("masks", [0, 1, 500])
def test_prefilter_of_any_size_preserves_unsuperseded_null_key_and_duplicate_items(
    spark, masks
):
    choose = random.Random(1).choice
    labels = ["P1"] * 20 + ["P2", "T1", None]
    sections = [1] * 20 + [2, None]
    items = [
        item(
            load_id,
            id_aluno=load_id % 7,
            pos=pos,
            prova=choose(labels),
            idturmadisc=choose(sections),
        )
        for load_id in range(150)
        for pos in range(3)
    ]
    items += [*items[::5], item(None, prova="P3"), item(150, id_aluno=None)]
    items_df = materialize(make_df(spark, FEED_ITEMS, items))
    with settings(spark, {MAX_BROADCAST_BYTES: masks}):
        assert not is_small(items_df)
        latest_df = get_latest_items(items_df, ASSESSMENT_KEY)
    assert values(latest_df) == values(
        last_writes(cast_items(items_df), ASSESSMENT_KEY, ITEM_ORDER)
    )
