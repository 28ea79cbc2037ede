"""Tests for the typed event tables."""

from playmart.analytics.payloads import OTHER_EVENTS, write_typed_tables
from playmart.models.staging import EVENTS
from playmart.storage.tables import TableStore
from tests.compare import assert_same_rows
from tests.made_up import event, write_source


def test_writes_typed_table_per_event_name_and_overwrites_on_rerun(spark, tmp_path):
    rows = [
        event(
            "1",
            "p",
            "2024-02-05",
            "Item_Crafted",
            materials_used=["tape"],
            chapter_id="2",
            x=1,
        ),
        event("2", "p", "2024-02-05", "item_crafted "),
        event("3", "p", "2024-02-05", None),
    ]
    events_df = EVENTS.read(
        spark, write_source(tmp_path / "source", raw_game_events=rows)
    )
    store = TableStore(spark, tmp_path / "target")
    for _ in range(2):
        write_typed_tables(events_df, store)

    item_crafted_df = store.read("item_crafted").drop(*events_df.columns)
    assert item_crafted_df.schema.simpleString() == (
        "struct<chapter_id:bigint,item_type:string,materials_used:array<string>,"
        "crafting_time_seconds:double,success:boolean,workbench_used:boolean>"
    )
    assert item_crafted_df.collect() == [(None, None, ["tape"], None, None, None)]
    assert store.read("game_closed").isEmpty()
    assert_same_rows(store.read(OTHER_EVENTS), events_df.filter("event_id > '1'"))
