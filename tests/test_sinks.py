"""Writers: schema checks, partition overwrite, keyed upsert with staging."""

import pytest
from pyspark.sql import functions as F

from playfacts.plans import sinks, versions
from playfacts.plans.storage import fresh_location
from playfacts.schemas import ROOMS_SCHEMA
from playfacts.sources.events import EVENT_SCHEMA, SchemaMismatch, read_events
from tests.events import event, frame


def test_read_events_rejects_missing_and_retyped_columns(spark):
    rows = [event(1, "2026-04-01 10:00:00", "levelUp", 5, 10)]
    good_at = fresh_location(spark, "events")
    frame(spark, rows).withColumn("extra", F.lit(1)).write.parquet(good_at)
    assert read_events(spark, good_at).columns == EVENT_SCHEMA.fieldNames()

    missing_at = fresh_location(spark, "events")
    frame(spark, rows).drop("price_usd").write.parquet(missing_at)
    with pytest.raises(SchemaMismatch, match="price_usd"):
        read_events(spark, missing_at)

    retyped_at = fresh_location(spark, "events")
    frame(spark, rows).withColumn("score", F.col("score").cast("int")).write.parquet(retyped_at)
    with pytest.raises(SchemaMismatch, match="score"):
        read_events(spark, retyped_at)


def test_every_file_of_an_event_table_is_checked(spark):
    rows = frame(spark, [event(i, "2026-04-01 10:00:00", "levelUp", 5, 10, date="null" if i else None) for i in range(2)])
    by_day = fresh_location(spark, "events")
    sinks.write_clustered(rows, by_day, ["date_utc"], ["player_id"])
    assert read_events(spark, by_day).count() == 2
    for damaged in (rows.drop("price_usd"), rows.withColumn("price_usd", F.col("price_usd").cast("double"))):
        at = fresh_location(spark, "events")
        rows.coalesce(1).write.parquet(at)
        damaged.coalesce(1).write.mode("append").parquet(at)
        with pytest.raises(SchemaMismatch, match="price_usd"):
            read_events(spark, at)


def test_partition_overwrite_replaces_only_present_days(spark):
    at = fresh_location(spark, "events")
    first = [event(i, f"2026-04-0{d} 10:00:00", "levelUp", i, 1) for i, d in enumerate([1, 2, 3])]
    first.append(event(9, "2026-04-01 11:00:00", "levelUp", 9, 1, date="null"))
    sinks.write_clustered(frame(spark, first), at, ["date_utc"], ["player_id"])
    late = [event(20, "2026-04-02 12:00:00", "levelUp", 20, 2)]
    sinks.overwrite_partitions(frame(spark, late), at, ["date_utc"], ["player_id"])
    got = sorted((r.event_id, str(r.date_utc)) for r in sinks.read_table(spark, at, EVENT_SCHEMA).collect())
    assert got == [(0, "2026-04-01"), (2, "2026-04-03"), (9, "None"), (20, "2026-04-02")]


def _room(room_id, players):
    return (room_id, 1, 4, 10, None, None, players, 0, 0, 0.0, None, 0, 0)


def test_upsert_updates_inserts_and_keeps_others(spark):
    at = fresh_location(spark, "rooms")
    sinks.write_keyed(spark.createDataFrame([_room(1, 1), _room(2, 2), _room(None, 3)], ROOMS_SCHEMA), at, ["room_id"])
    updates = spark.createDataFrame([_room(2, 20), _room(4, 40), _room(None, 30)], ROOMS_SCHEMA)
    sinks.merge_upsert(spark, updates, at, ["room_id"], ROOMS_SCHEMA, null_safe=True)
    got = sorted((str(r.room_id), r.actual_players) for r in sinks.read_table(spark, at, ROOMS_SCHEMA).collect())
    assert got == [("1", 1), ("2", 20), ("4", 40), ("None", 30)]

    sinks.merge_upsert(spark, spark.createDataFrame([_room(None, 7)], ROOMS_SCHEMA), at,
                       ["room_id"], ROOMS_SCHEMA, null_safe=False)
    nulls = sorted(r.actual_players for r in sinks.read_table(spark, at, ROOMS_SCHEMA).collect()
                   if r.room_id is None)
    assert nulls == [7, 30]


def test_upsert_rejects_repeated_keys_and_leaves_target(spark):
    at = fresh_location(spark, "rooms")
    sinks.write_keyed(spark.createDataFrame([_room(1, 1)], ROOMS_SCHEMA), at, ["room_id"])
    dup = spark.createDataFrame([_room(2, 1), _room(2, 2)], ROOMS_SCHEMA)
    with pytest.raises(sinks.DuplicateKeys):
        sinks.merge_upsert(spark, dup, at, ["room_id"], ROOMS_SCHEMA)
    assert [r.room_id for r in sinks.read_table(spark, at, ROOMS_SCHEMA).collect()] == [1]


@pytest.mark.parametrize("stop_at", ["_write_buckets", "publish"])
def test_a_merge_stopped_at_any_step_leaves_the_table(spark, monkeypatch, stop_at):
    at = fresh_location(spark, "rooms")
    sinks.write_keyed(spark.createDataFrame([_room(i, 1) for i in range(20)], ROOMS_SCHEMA), at, ["room_id"])
    updates = spark.createDataFrame([_room(i, 2) for i in range(10, 25)], ROOMS_SCHEMA)
    owner = versions if stop_at == "publish" else sinks
    whole = getattr(owner, stop_at)

    def broken(*args):
        if stop_at == "_write_buckets":  # some new files are there, others not yet
            whole(args[0].where("room_id < 15"), *args[1:])
        raise RuntimeError("lost")

    stored = lambda: sorted((r.room_id, r.actual_players) for r in sinks.read_table(spark, at, ROOMS_SCHEMA).collect())
    with monkeypatch.context() as patch:
        patch.setattr(owner, stop_at, broken)
        with pytest.raises(RuntimeError, match="lost"):
            sinks.merge_upsert(spark, updates, at, ["room_id"], ROOMS_SCHEMA)
    assert stored() == [(i, 1) for i in range(20)]
    assert len(versions.unused_folders(spark, at)) == 1
    sinks.merge_upsert(spark, updates, at, ["room_id"], ROOMS_SCHEMA)
    assert stored() == [(i, 1 if i < 10 else 2) for i in range(25)]


def test_of_two_merges_at_once_one_fails(spark):
    at = fresh_location(spark, "rooms")
    sinks.write_keyed(spark.createDataFrame([_room(1, 1)], ROOMS_SCHEMA), at, ["room_id"])
    read = versions.current(spark, at)
    sinks.merge_upsert(spark, spark.createDataFrame([_room(2, 2)], ROOMS_SCHEMA), at, ["room_id"], ROOMS_SCHEMA)
    with pytest.raises(versions.ConcurrentWrite):
        versions.publish(spark, at, read.number, read.folders)
    assert sinks.read_table(spark, at, ROOMS_SCHEMA).count() == 2


def test_keyed_tables_can_begin_empty(spark):
    none, one = (spark.createDataFrame(rows, ROOMS_SCHEMA) for rows in ([], [_room(1, 1)]))
    for build in (lambda at: sinks.write_keyed(none, at, ["room_id"]), lambda at: sinks.merge_upsert(spark, none, at, ["room_id"], ROOMS_SCHEMA)):
        at = fresh_location(spark, "rooms")
        build(at)
        assert sinks.read_table(spark, at, ROOMS_SCHEMA).count() == 0
        sinks.merge_upsert(spark, one, at, ["room_id"], ROOMS_SCHEMA)
        assert [r.room_id for r in sinks.read_table(spark, at, ROOMS_SCHEMA).collect()] == [1]


def test_whole_overwrite_does_not_double(spark):
    at = fresh_location(spark, "events")
    df = frame(spark, [event(1, "2026-04-01 10:00:00", "levelUp", 5, 10)] * 2)
    sinks.write_table(df, at)
    sinks.write_table(df, at)
    assert sinks.read_table(spark, at, EVENT_SCHEMA).count() == 2
