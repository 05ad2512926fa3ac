import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stocktide.errors import ConcurrentRunError, ConstraintViolationError
from stocktide.mart.audit import audit_changes
from stocktide.mart.tables import Table
from stocktide.plans.stages import upsert_all
from stocktide.sources.folders import Journal
from tests.compare import collect_sorted_rows
from tests.shops import make_daily_df

COLUMNS = {"date": "date", "product_id": "string", "qty_sold": "bigint"}
UNITS = Table("units", COLUMNS, key=("date", "product_id"), day="date")
OTHER = Table(
    "other",
    COLUMNS,
    key=("date", "product_id"),
    optional=("date", "qty_sold"),
    day="date",
)
LATEST = Table("latest", COLUMNS, key=("product_id",), day="date")
MON, TUE, WED = (date(2018, 1, day) for day in (1, 2, 3))
INITIAL_ROWS = [(MON, "a", 1), (TUE, "a", 2), (TUE, "b", 3)]


@pytest.fixture
def mart(spark, warehouse):
    upsert_all(warehouse.mart, {UNITS: make_daily_df(spark, INITIAL_ROWS)})
    return warehouse.mart


def test_unloaded_table_returns_empty_df_with_schema(warehouse):
    df = warehouse.mart.read(UNITS)
    assert (df.dtypes, df.count()) == (list(COLUMNS.items()), 0)


def test_upsert_merges_rows_and_is_idempotent(spark, mart):
    for _ in range(2):
        assert upsert_all(
            mart, {UNITS: make_daily_df(spark, [(TUE, "b", 30), (WED, "c", 40)])}
        ) == {UNITS: 2}
        assert collect_sorted_rows(mart.read(UNITS)) == [
            (MON, "a", 1),
            (TUE, "a", 2),
            (TUE, "b", 30),
            (WED, "c", 40),
        ]


def test_upsert_rewrites_only_changed_partitions_and_rerun_is_noop(spark, mart):
    march = date(2018, 3, 1)
    upsert_all(mart, {UNITS: make_daily_df(spark, [(march, "a", 4), (march, "b", 5)])})
    previous_version = mart.current()
    upsert_all(mart, {UNITS: make_daily_df(spark, [*INITIAL_ROWS, (march, "b", 50)])})
    written_df = spark.read.parquet(
        *(mart.current().folders() - previous_version.folders())
    )
    assert collect_sorted_rows(written_df) == [(march, "a", 4), (march, "b", 50)]
    assert collect_sorted_rows(previous_version.read(UNITS)) == [
        *INITIAL_ROWS,
        (march, "a", 4),
        (march, "b", 5),
    ]
    files = set(Path(mart.root).rglob("*"))
    upsert_all(mart, {UNITS: make_daily_df(spark, [*INITIAL_ROWS, (march, "b", 50)])})
    assert set(Path(mart.root).rglob("*")) == files


def test_upsert_compares_keys_only_in_changed_partitions(spark, mart, monkeypatch):
    march, audit_calls = date(2018, 3, 1), []

    def spy_audit_changes(table, batch, stored):
        audit_calls.append((collect_sorted_rows(batch), collect_sorted_rows(stored)))
        return audit_changes(table, batch, stored)

    monkeypatch.setattr("stocktide.mart.store.audit_changes", spy_audit_changes)
    for units in (4, 5, 5):
        assert upsert_all(
            mart, {UNITS: make_daily_df(spark, [*INITIAL_ROWS, (march, "a", units)])}
        ) == {UNITS: 4}
        assert collect_sorted_rows(mart.read(UNITS)) == [
            *INITIAL_ROWS,
            (march, "a", units),
        ]
    assert audit_calls == [([(march, "a", 5)], [(march, "a", 4)])]


def test_upsert_detects_value_and_null_swapped_between_columns(spark, warehouse):
    table = Table(
        "pairs",
        COLUMNS | {"spare": "bigint"},
        UNITS.key,
        optional=("qty_sold", "spare"),
        day="date",
    )
    for values in ((1, None), (None, 1)):
        upsert_all(
            warehouse.mart,
            {table: spark.createDataFrame([(MON, "a", *values)], table.schema)},
        )
    assert collect_sorted_rows(warehouse.mart.read(table)) == [(MON, "a", None, 1)]


def test_single_day_read_prunes_partitions_and_spans_few_files(
    spark, warehouse, settings, capsys
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    rows = [
        (MON + timedelta(offset), str(product), 1)
        for offset in range(90)
        for product in range(50)
    ]
    upsert_all(warehouse.mart, {UNITS: make_daily_df(spark, rows)})
    day_df = warehouse.mart.current().read(UNITS, ["2018-02-14"])
    day_df.explain()
    assert re.search(
        r"PartitionFilters: \[[^\]]*period#\d+ = 2018-02-01", capsys.readouterr().out
    )
    assert day_df.count() == 50
    assert day_df.select(F.input_file_name()).distinct().count() <= 2


def test_upsert_rejects_duplicate_keys_even_for_unchanged_rows(spark, mart):
    with pytest.raises(
        ConstraintViolationError, match="1 nulls in qty_sold; 1 repeated keys"
    ):
        upsert_all(
            mart,
            {
                UNITS: make_daily_df(
                    spark, [INITIAL_ROWS[0], INITIAL_ROWS[0], (TUE, "a", None)]
                )
            },
        )


def test_empty_batch_does_not_create_new_version(spark, mart):
    upsert_all(mart, {UNITS: make_daily_df(spark, [])})
    assert mart.current().number == 1


def test_upsert_matches_null_keys_and_overwrites_values_with_null(spark, mart):
    for units in (1, None):
        upsert_all(mart, {OTHER: make_daily_df(spark, [(None, "a", units)])})
    assert collect_sorted_rows(mart.read(OTHER)) == [(None, "a", None)]


def test_upsert_updates_date_of_existing_key(spark, mart):
    for batch in ([(MON, "a", 1), (MON, "b", 1)], [(WED, "a", 2)]):
        upsert_all(mart, {LATEST: make_daily_df(spark, batch)})
    assert collect_sorted_rows(mart.read(LATEST)) == [(MON, "b", 1), (WED, "a", 2)]


@pytest.mark.parametrize(
    ("faulty", "rule"),
    [
        ([(WED, "a", 1), (WED, "a", 2)], "1 repeated keys"),
        ([(WED, None, 1)], "1 nulls in product_id"),
    ],
)
def test_constraint_violation_leaves_all_tables_unchanged(spark, mart, faulty, rule):
    with pytest.raises(ConstraintViolationError, match=f"other: {rule}"):
        upsert_all(
            mart,
            {
                UNITS: make_daily_df(spark, [(MON, "a", 99)]),
                OTHER: make_daily_df(spark, faulty),
            },
        )
    assert (
        collect_sorted_rows(mart.read(UNITS)),
        collect_sorted_rows(mart.read(OTHER)),
    ) == (INITIAL_ROWS, [])
    assert [Path(folder).parent.name for folder in mart.unused_folders()] == [
        "other",
        "units",
    ]


def test_second_commit_of_concurrent_loads_is_rejected(spark, mart):
    with pytest.raises(ConcurrentRunError), mart.load() as stale_load:
        stale_load.clear(UNITS)
        upsert_all(mart, {UNITS: make_daily_df(spark, [(WED, "c", 4)])})
    assert collect_sorted_rows(mart.read(UNITS)) == [*INITIAL_ROWS, (WED, "c", 4)]


def test_task_retries_write_and_count_rows_exactly_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = (
        spark.range(50_000, numPartitions=2)
        .select(F.lit(MON), F.col("id").cast("string"), "id")
        .toDF(*COLUMNS)
    )
    with warehouse.mart.load() as load:
        write_result = load.append(
            UNITS, df.mapInArrow(fail_on_first_attempt, UNITS.schema)
        )
    assert write_result.row_count == warehouse.mart.read(UNITS).count() == 50_000


def test_sql_views_stay_pinned_to_their_version(spark, mart):
    mart.current().create_views(UNITS)
    upsert_all(mart, {UNITS: make_daily_df(spark, [(MON, "a", 99)])})
    assert collect_sorted_rows(spark.sql("SELECT * FROM units")) == INITIAL_ROWS


def test_insert_new_preserves_existing_rows_and_returns_inserted_rows(spark, mart):
    with mart.load() as load:
        inserted_df = load.insert_new(
            UNITS, make_daily_df(spark, [(TUE, "b", 99), (TUE, "c", 4), (WED, "a", 5)])
        )
    assert collect_sorted_rows(inserted_df) == [(TUE, "c", 4), (WED, "a", 5)]
    assert collect_sorted_rows(mart.read(UNITS)) == INITIAL_ROWS + collect_sorted_rows(
        inserted_df
    )


def test_replacing_date_range_deletes_keys_missing_from_batch(spark, mart):
    with mart.load() as load:
        load.replace(UNITS, make_daily_df(spark, [(WED, "c", 4)]), since=TUE)
    assert collect_sorted_rows(mart.read(UNITS)) == [(MON, "a", 1), (WED, "c", 4)]


def test_incremental_loads_keep_one_directory_per_month(spark, warehouse):
    days = [MON + timedelta(offset) for offset in range(7)]
    for today, tomorrow in zip(days, days[1:]):
        with warehouse.mart.load() as load:
            increment_df = make_daily_df(spark, [(today, "a", 1), (tomorrow, "a", 10)])
            load.accumulate(UNITS, increment_df, {"qty_sold": F.sum("qty_sold")})
        assert len(warehouse.mart.current().folders()) == 1
    assert collect_sorted_rows(warehouse.mart.read(UNITS)) == [
        (day, "a", units) for day, units in zip(days, [1, *[11] * 5, 10])
    ]


def test_journal_returns_latest_record_after_each_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    for sequence_number in range(1, 19):
        journal.write(sequence_number, {"said": sequence_number})
        assert journal.latest() == (sequence_number, {"said": sequence_number})
