from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remanso.errors import IncompleteErasureError
from remanso.plans.maintenance import (
    archive_days,
    category_totals_by_day,
    compact,
    erase_ids,
)
from remanso.queries.lake import lake_compact_files
from remanso.queries.sql_fragments import MEASURES
from remanso.schemas import LAKE_SALE_SCHEMA
from remanso.sources.lake import Lake
from tests.support import (
    DAY,
    assert_rows,
    data_files,
    day,
    make_event,
    make_df,
    interrupted,
    make_raw_lake_df,
    collect_rows,
    collect_sql_rows,
)


@pytest.fixture
def lake(spark, path):
    """Create three date partitions and a null partition, five files each. Customer 7 has a sale on the second day."""
    sale_offsets = [0, DAY, 2 * DAY, None]
    sales = [
        make_event(n, sold=sale_offsets[n % 4], categoria=["a", "a", None][n % 3])
        for n in range(60)
    ]
    sales[1]["cliente_id"] = 7
    return Lake.create(make_raw_lake_df(spark, sales), path, max_rows_per_file=3)


def count_files_per_partition(lake):
    return sorted(
        Counter(name.split("/")[0] for name in data_files(lake.path)).values()
    )


def test_compaction_preserves_rows_and_is_idempotent(lake):
    rows_before = collect_rows(lake.read())
    assert set(compact(lake)) == {day(0), day(1), day(2), None}
    assert count_files_per_partition(lake) == [1, 1, 1, 1]
    assert collect_rows(lake.read()) == rows_before
    assert compact(lake) == []


def test_compaction_can_skip_recent_partitions(lake):
    assert compact(lake, before=day(1)) == [day(0)]
    assert count_files_per_partition(lake) == [1, 5, 5, 5]


def test_null_partition_can_be_compacted_alone_without_explicit_schema(spark, lake):
    compact(lake, before=day(9))
    assert compact(Lake(spark, lake.path)) == [None]
    assert (lake.read().count(), count_files_per_partition(lake)) == (60, [1, 1, 1, 1])


def test_large_partition_compacts_to_files_near_target_size(spark, path):
    df = spark.range(400_000).select(
        F.xxhash64("id").alias("noise"), F.lit(day(0)).alias("dt")
    )
    compact(Lake.create(df, path, max_rows_per_file=10_000), target_bytes=800_000)
    assert [Path(path, name).stat().st_size for name in data_files(path)] == [
        pytest.approx(800_000, rel=0.4)
    ] * 4


def test_interrupted_compaction_can_be_retried(lake):
    rows_before = collect_rows(lake.read())
    with interrupted(Lake, "_overwrite"):
        compact(lake)
    compact(lake)
    assert (collect_rows(lake.read()), count_files_per_partition(lake)) == (
        rows_before,
        [1, 1, 1, 1],
    )


def test_raw_lake_compacts_to_one_file_per_partition(spark, odd_dir):
    expected_sql = f"""SELECT data_venda::DATE AS dt, {MEASURES}, count(DISTINCT recebido_em::DATE), 1
        FROM eventos_venda WHERE dt IS NOT NULL GROUP BY dt"""
    assert collect_rows(lake_compact_files(spark, odd_dir)) == collect_sql_rows(
        odd_dir, expected_sql
    )


def test_erasure_rewrites_only_partitions_containing_the_id(spark, lake):
    ids_df = make_df(spark, "cliente_id long", [(7,), (7,), (99,), (None,)])
    unaffected_files = {
        name: mtime
        for name, mtime in data_files(lake.path).items()
        if "03-11" not in name
    }
    assert erase_ids(lake, ids_df) == [day(1)]
    assert unaffected_files.items() <= data_files(lake.path).items()
    ids_per_file = [
        pq.ParquetFile(file).read()["cliente_id"].to_pylist()
        for file in Path(lake.path).rglob("*.parquet")
    ]
    assert Counter(
        customer_id for file_ids in ids_per_file for customer_id in file_ids
    ) == {10: 59, None: 1}
    assert erase_ids(lake, ids_df) == []


def test_rewrite_preserves_columns_added_by_schema_evolution(spark, lake):
    lake.append(
        make_raw_lake_df(spark, [make_event(cliente_id=7)]).withColumn(
            "canal", F.lit("web")
        )
    )
    compact(lake)
    erase_ids(lake, make_df(spark, "cliente_id long", [(7,)]))
    assert_rows(
        lake.as_stored().read().dropna(subset="canal").select("cliente_id", "canal"),
        [(None, "web")],
    )


def test_retention_handles_partial_delete_and_late_arriving_files(
    spark, lake, tmp_path
):
    archive_path = str(tmp_path / "archive")
    partition_dirs = archive_days(lake, archive_path, day(2))
    assert partition_dirs == [f"{lake.path}/dt={day(0)}", f"{lake.path}/dt={day(1)}"]
    assert lake.read().count() == 60

    next(Path(partition_dirs[0]).glob("*.parquet")).unlink()
    lake.append(make_raw_lake_df(spark, [make_event(categoria=None)]))
    for partition_dir in archive_days(lake, archive_path, day(2)):
        for file in Path(partition_dir).iterdir():
            file.unlink()
    archive_days(lake, archive_path, day(2))
    assert_rows(
        category_totals_by_day(lake, archive_path)
        .groupBy("dt", "kept_as")
        .sum("qtd_eventos"),
        [
            (day(0), "summary", 16),
            (day(1), "summary", 15),
            (day(2), "detail", 15),
            (None, "detail", 15),
        ],
    )


def test_compaction_and_erasure_preserve_archived_totals(spark, lake, tmp_path):
    archive_path = str(tmp_path / "archive")
    late_df = make_raw_lake_df(spark, [make_event(sold=DAY, cliente_id=8)])

    def get_totals():
        return (
            category_totals_by_day(lake, archive_path)
            .filter(F.col("dt") == day(1))
            .groupBy("kept_as")
            .sum("qtd_eventos")
        )

    archive_days(lake, archive_path, day(2))
    assert_rows(get_totals(), [("summary", 15)])
    erase_ids(lake, make_df(spark, "cliente_id long", [(7,)]))
    archive_days(lake, archive_path, day(2))
    assert_rows(get_totals(), [("summary", 15)])
    lake.append(late_df)
    assert_rows(get_totals(), [("summary", 15), ("detail", 1)])
    with interrupted(Lake, "_overwrite"):
        compact(lake)
    archive_days(lake, archive_path, day(2))
    assert_rows(get_totals(), [("summary", 16)])
    with pytest.raises(ValueError, match="is archived in"):
        archive_days(lake, str(tmp_path / "another"), day(2))


def test_erasure_fails_while_leftover_staging_files_contain_the_id(spark, lake):
    with interrupted(Lake, "_overwrite"):
        compact(lake)
    assert erase_ids(lake, make_df(spark, "cliente_id long", [(99,)])) == []
    with pytest.raises(IncompleteErasureError, match="_staging/rewrite-"):
        erase_ids(lake, make_df(spark, "cliente_id long", [(7,)]))
    assert lake.read().filter("cliente_id = 7").isEmpty()

    # Simulate a truncated file left behind by a killed task.
    Path(lake.path, "_temporary").mkdir()
    Path(lake.path, "_temporary", "half.parquet").write_bytes(
        b"PAR1 and no more than this"
    )
    with pytest.raises(IncompleteErasureError):
        erase_ids(lake, make_df(spark, "cliente_id long", [(99,)]))


def test_compaction_rejects_streaming_file_sink_output(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(PermissionError, match="streaming file sink"):
        compact(Lake(spark, str(tmp_path), LAKE_SALE_SCHEMA))
