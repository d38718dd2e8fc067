import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remanso.errors import CopyMismatchError
from remanso.operators.windows import window_totals
from remanso.plans import inspection
from remanso.plans.exports import EXPORT_OPTIONS, export
from remanso.queries.lake import lake_file_inventory
from remanso.queries.sql_fragments import DATED_SALES
from remanso.schemas import LAKE_SALE_SCHEMA, SALE_COLUMNS
from remanso.session import session_settings
from remanso.sources.files import FileStore
from remanso.sources.lake import Lake, with_partition_date
from remanso.sources.snapshots import SnapshotStore
from remanso.sources.workspace import (
    Workspace,
    materialize,
    get_checkpoint_dir,
    temporary_tables,
)
from tests.support import (
    DAY,
    assert_rows,
    data_files,
    day,
    make_event,
    interrupted,
    make_raw_lake_df,
    collect_rows,
    collect_sql_rows,
)


@pytest.fixture
def sales(spark):
    return make_raw_lake_df(
        spark, [make_event(i, sold=i % 3 * DAY + i) for i in range(330)]
    )


def test_files_store_sale_columns_and_path_stores_partition_date(sales, path):
    Lake.create(sales, path, max_rows_per_file=50)
    files = [
        pq.ParquetFile(f"{path}/{name}")
        for name in data_files(path)
        if name.startswith("dt=2025-03-10/")
    ]
    assert {tuple(file.schema.names) for file in files} == {SALE_COLUMNS}
    assert sorted(file.metadata.num_rows for file in files) == [10, 50, 50]


def test_only_skewed_partition_is_split_across_write_tasks(spark, path):
    partition_date = F.when(F.col("id") % 100 == 0, day(0)).otherwise(day(1))
    skewed_df = spark.range(200_000, numPartitions=16).select(
        F.xxhash64("id").alias("noise"), partition_date.alias("dt")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        file_counts = Lake.create(skewed_df, path).row_counts(Lake(spark, path).files())
    assert file_counts[day(0)] == 1 and file_counts[day(1)] >= 8


def test_create_rejects_non_empty_path(sales, path):
    Lake.create(sales, path)
    with pytest.raises(FileExistsError):
        Lake.create(sales, path)


def test_read_day_scans_only_requested_partition(spark, sales, path):
    lake = Lake.create(sales, path)
    assert all("/dt=2025-03-11/" in name for name in lake.read_day(day(1)).inputFiles())
    assert collect_rows(lake.read_day(day(1))) == collect_rows(
        sales.filter(F.col("dt") == day(1))
    )
    assert (
        lake.read_day(day(9)).collect()
        == Lake(spark, path).read_day(day(9)).collect()
        == []
    )


def test_read_day_defaults_to_today(spark, path):
    today_event = make_event(2, data_venda=datetime.datetime.now(datetime.UTC))
    assert_rows(
        Lake.create(make_raw_lake_df(spark, [make_event(1), today_event]), path)
        .read_day()
        .select("evento_id"),
        [(2,)],
    )


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 2, 3])
def test_retry_of_interrupted_append_writes_exactly_once(
    spark, sales, path, moves_before_the_stop
):
    lake = Lake(spark, path, LAKE_SALE_SCHEMA)
    with interrupted(FileStore, "move", after=moves_before_the_stop):
        lake.append_once(sales, "first")
    lake.append_once(sales, "first")
    lake.append_once(sales, "first")
    assert collect_rows(lake.read()) == collect_rows(sales)


def test_replace_partitions_leaves_other_partitions_unchanged(spark, sales, path):
    lake = Lake.create(sales, path)
    unaffected_files = {
        name: mtime for name, mtime in data_files(path).items() if "03-11" not in name
    }
    lake.replace_partitions(make_raw_lake_df(spark, [make_event(999, sold=DAY)]))
    assert unaffected_files.items() <= data_files(path).items()
    assert_rows(lake.read_day(day(1)).select("evento_id"), [(999,)])


def test_rewrite_can_empty_partition_and_cleans_up_staging(sales, path):
    lake = Lake.create(sales, path)
    lake.rewrite(lake.read_day(day(0)), [day(0), day(1)])
    assert collect_rows(lake.read()) == collect_rows(
        sales.filter(F.col("dt") != day(1))
    )
    assert lake.leftovers() == []


def test_interrupted_rewrite_recovers_lost_partition_from_staging(sales, path):
    lake = Lake.create(sales, path)
    with interrupted(Lake, "_overwrite"):
        lake.rewrite(lake.read().withColumn("quantidade", F.lit(9)), lake.days())
    for file in Path(path, "dt=2025-03-11").iterdir():
        file.unlink()

    lake.append(sales)
    lake.recover()
    assert collect_rows(lake.read()) == collect_rows(sales) + collect_rows(
        sales.withColumn("quantidade", F.lit(9))
    )


def test_rewrite_aborts_on_missing_rows_or_unexpected_partitions(sales, path):
    lake = Lake.create(sales, path)
    files_before = data_files(path)
    with pytest.raises(CopyMismatchError):
        lake.rewrite(
            lake.read().filter("evento_id > 0"), lake.days(), keeps_row_counts=True
        )
    with pytest.raises(CopyMismatchError):
        lake.rewrite(lake.read(), [day(0)])
    assert data_files(path) == files_before


def test_inventory_matches_files_on_disk(sales, path):
    inventory_df = inspection.file_inventory(
        Lake.create(sales, path, max_rows_per_file=40)
    )
    files = [Path(path, name) for name in data_files(path)]
    expected = [
        (f"file:{file}", pq.read_metadata(file).num_rows, file.stat().st_size)
        for file in files
    ]
    assert_rows(inventory_df.drop("dt"), expected)
    assert_rows(
        inspection.layout_by_day(inventory_df).drop("total_bytes"),
        [(day(n), 110, 3, 30, 40) for n in range(3)],
    )


def test_raw_lake_inventory_counts_all_rows(spark, retail_dir):
    layout_df = lake_file_inventory(spark, retail_dir, max_rows_per_file=500)
    expected_counts = collect_sql_rows(
        retail_dir, f"SELECT dt, count(*) FROM ({DATED_SALES}) GROUP BY dt"
    )
    assert collect_rows(layout_df, "dt", "row_count") == expected_counts
    assert layout_df.agg(F.max("largest_file_rows")).first()[0] == 500


def test_preview_reads_next_file_when_first_has_too_few_rows(sales, path):
    lake = Lake.create(sales, path, max_rows_per_file=4, order_by=["data_venda"])
    expected = [(day(i % 3), i // 3 + 1, i) for i in range(30)]
    assert_rows(
        inspection.preview_rows_by_day(lake, 10).select("dt", "ordinal", "evento_id"),
        expected,
    )


def test_preview_opens_only_required_files(spark, sales, path):
    Lake.create(sales, path, max_rows_per_file=20, order_by=["data_venda"])
    for partition_dir in Path(path).glob("dt=*"):
        for unneeded_file in sorted(partition_dir.glob("*.parquet"))[1:]:
            unneeded_file.write_bytes(b"corrupted on purpose")
    assert inspection.preview_rows_by_day(Lake(spark, path), 10).count() == 30


@pytest.mark.parametrize("by_arrow", [True, False])
def test_daily_check_job_count_does_not_scale_with_partition_count(
    spark, path, monkeypatch, by_arrow
):
    monkeypatch.setattr("remanso.sources.footers._arrow_reaches", lambda _: by_arrow)
    scheduler = spark._jsc.sc().dagScheduler()
    job_counts = []
    for num_days in (40, 80):
        sales_df = make_raw_lake_df(
            spark, [make_event(sold=i * DAY) for i in range(num_days)]
        )
        raw_lake = Lake.create(sales_df, f"{path}/raw {num_days}")
        window_lake = Lake.create(
            with_partition_date(window_totals(sales_df), "window_start"),
            f"{path}/windows {num_days}",
        )
        jobs_before = scheduler.numTotalJobs()
        check_df = (
            inspection.daily_check(raw_lake, window_lake)
            .filter("dataset = 'filas'")
            .select("column_names", "agrees")
        )
        assert_rows(check_df, [(",".join(SALE_COLUMNS), True)] * num_days)
        job_counts.append(scheduler.numTotalJobs() - jobs_before)
    assert job_counts[1] <= job_counts[0] + 2


def test_daily_check_detects_mismatched_totals_missing_partitions_and_schema_drift(
    spark, sales, path
):
    raw_lake = Lake.create(sales, f"{path}/raw")
    raw_lake.replace_partitions(
        sales.filter(F.col("dt") == day(0)).withColumn("canal", F.lit("web"))
    )
    totals_df = window_totals(
        sales.filter((F.col("dt") != day(2)) & (F.col("evento_id") != 1))
    )
    check_df = inspection.daily_check(
        raw_lake,
        Lake.create(with_partition_date(totals_df, "window_start"), f"{path}/windows"),
    )
    column_names = ",".join(SALE_COLUMNS)
    assert_rows(
        check_df.filter("dataset = 'filas'").select("dt", "column_names", "agrees"),
        [
            (day(0), f"{column_names},canal", True),
            (day(1), column_names, False),
            (day(2), column_names, False),
        ],
    )


@pytest.mark.parametrize("file_format", EXPORT_OPTIONS)
def test_export_round_trip_preserves_rows(spark, path, file_format):
    texts = [None, "", " padded ", 'a,"b"', "two\nlines", "back\\slash", "#", "ç😀"]
    sales_df = make_raw_lake_df(
        spark,
        [make_event(sold=0.000001, categoria=text) for text in texts]
        + [make_event(None, sold=None)],
    )
    exported_df = export(
        Lake.create(sales_df, f"{path}/lake"), f"{path}/export", file_format
    )
    assert collect_rows(exported_df) == collect_rows(sales_df)


def test_export_fails_when_round_trip_changes_a_value(spark, path):
    lake = Lake.create(
        make_raw_lake_df(
            spark, [make_event(categoria=EXPORT_OPTIONS["csv"]["nullValue"])]
        ),
        f"{path}/lake",
    )
    with pytest.raises(CopyMismatchError):
        export(lake, f"{path}/export", "csv")


def test_snapshots_retain_old_versions_and_skip_uncommitted_ones(spark, path):
    store = SnapshotStore(spark, path)
    store.add(spark.range(1))
    with interrupted(FileStore, "write_json"):
        store.add(spark.range(2))
    assert store.read().count() == 1
    store.add(spark.range(3))
    assert {version: store.read(version).count() for version in store.versions()} == {
        1: 1,
        3: 3,
    }
    with pytest.raises(LookupError):
        store.read(2)


def test_workspace_is_under_checkpoint_dir_and_rejects_deletes_outside_its_root(
    spark, tmp_path
):
    workspace = Workspace(spark, "test")
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert workspace.root.startswith(f"file:{get_checkpoint_dir(spark)}/")
    for external_path in (
        str(tmp_path),
        workspace.path(".."),
        f"{workspace.root}-other",
    ):
        with pytest.raises(PermissionError):
            workspace.remove(external_path)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()
