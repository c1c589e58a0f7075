"""Tests that selector induction scales by adding partitions rather than growing them. The pages are synthetic."""

from shelfwatch.operators import induction
from tests.support import create_input_df, physical_plan, collect_tuples

CARD_TEMPLATE = '<div class="tile"><img src="/{0}.jpg"><h3 class="title">Keyboard {0}</h3><p class="cost">{0} ₽</p></div>'


def test_partition_count_scales_with_element_count(spark, monkeypatch):
    html = f"<html><body>{''.join(map(CARD_TEMPLATE.format, (101, 102, 103)))}</body></html>"
    pages_df = create_input_df(
        spark,
        "crawl_pages",
        [{"page_id": n, "site": "shop", "html": html} for n in range(10)],
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(induction, "ELEMENTS_PER_TASK", 20)
    selectors_df = induction.induce_selectors(pages_df, [])
    # 10 pages of 14 elements at 20 elements per task give 7 partitions.
    assert ", 7), REPARTITION_BY_NUM" in physical_plan(selectors_df)
    assert sorted(
        collect_tuples(selectors_df.select("field_name", "n_cards", "coverage"))
    ) == [(field, 30, 1.0) for field in ("card", "image", "name", "price")]
