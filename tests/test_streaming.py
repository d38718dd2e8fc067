"""Test streaming jobs across interruptions and restarts. The malformed messages and lines are synthetic."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from remanso import schemas
from remanso.operators.joins import lookup
from remanso.operators.windows import window_totals
from remanso.plans.inspection import daily_check
from remanso.plans.maintenance import compact, erase_ids
from remanso.plans.merging import NUM_BUCKETS
from remanso.queries.streams import (
    STREAM_ENRICHED_WINDOW_SALES_SQL,
    stream_enriched_window_sales,
)
from remanso.sources.lake import Lake, with_partition_date
from remanso.sources.retail import CUSTOMERS, EVENTS
from remanso.sources.streams import read_parquet_stream
from remanso.sources.workspace import materialize
from remanso.streaming import cancellations, landing, tables, windows
from remanso.streaming.datalake import DataLakeJob, MaintenanceConfig
from remanso.streaming.dead_letters import DeadLetterStore
from remanso.streaming.runs import StreamRun
from tests.support import (
    DAY,
    assert_matches_sql,
    assert_rows,
    at,
    data_files,
    day,
    make_event,
    events,
    make_df,
    interrupted,
    collect_rows,
    shuffle_writes,
)


class FileStreamSource:
    """Test source that appends Parquet files to a directory and reads them as a stream."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.schema = schema

    def deliver(self, *rows):
        if rows:
            make_df(self.spark, self.schema, rows).coalesce(1).write.mode(
                "append"
            ).parquet(self.path)
        return read_parquet_stream(self.spark, self.path, self.schema)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", schemas.SALE_EVENT_SCHEMA)


@pytest.fixture
def queue(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "queue", schemas.QUEUE_DELIVERY_SCHEMA)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


def simulate_crash_before_last_commit(run):
    """Delete the last checkpoint commit to force a batch replay, as if the job crashed after writing its output."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def message(message_id, sold):
    body = {
        "evento_id": message_id,
        "categoria": "Livros",
        "quantidade": 1,
        "data_venda": at(sold).isoformat(),
    }
    return {"mensagem_id": message_id, "corpo": json.dumps(body)}


def test_windows_are_emitted_once_across_restarts_and_drop_late_sales(feed, path, run):
    def run_and_collect(*seconds):
        lake = windows.stream_window_totals(
            feed.deliver(*[make_event(sold=second) for second in seconds]), path, run
        )
        return sorted(
            collect_rows(lake.read(), "window_start", "qtd_eventos").elements()
        )

    assert run_and_collect(0, 29.999999, 30, None) == []
    assert run_and_collect(10, 89.999999) == []
    assert run_and_collect(90) == [(at(0), 3)]
    assert run_and_collect(5, 31, 600) == [
        (at(0), 3),
        (at(30), 2),
        (at(60), 1),
        (at(90), 1),
    ]
    files = data_files(path)
    simulate_crash_before_last_commit(run)
    assert len(run_and_collect()) == 4
    assert data_files(path) == files


def test_window_file_contains_category_bounds_and_three_measures(feed, path, run):
    sales = [
        make_event(
            n,
            sold=n * 0.4,
            categoria="Alimentos",
            quantidade=3,
            valor_total=Decimal(63),
        )
        for n in range(70)
    ]
    sales += [
        make_event(
            sold=29, categoria="Alimentos", quantidade=4, valor_total=Decimal(70)
        )
    ] * 2
    windows.stream_window_totals(feed.deliver(*sales, make_event(sold=90)), path, run)
    (name,) = data_files(path)
    assert name.startswith("dt=2025-03-10/")
    assert [
        list(row.items()) for row in pq.ParquetFile(f"{path}/{name}").read().to_pylist()
    ] == [
        [
            ("categoria", "Alimentos"),
            ("window_start", at(0)),
            ("window_end", at(30)),
            ("qtd_eventos", 72),
            ("faturamento", 4550.0),
            ("qtd_itens", 218),
        ]
    ]


def test_custom_length_streaming_windows_align_with_batch_windows(
    spark, feed, path, run
):
    sales = [make_event(sold=second) for second in (0, 5, 11, 100, -46_000 * DAY)]
    lake = windows.stream_window_totals(
        feed.deliver(*sales, make_event(sold=DAY)),
        path,
        run,
        seconds=26,
        slide_seconds=11,
    )
    assert collect_rows(lake.read().drop("dt")) == collect_rows(
        window_totals(events(spark, sales), 26, 11)
    )


def test_each_message_is_ingested_or_dead_lettered_exactly_once(
    spark, queue, path, run, tmp_path
):
    dead_letter_path = str(tmp_path / "dead")
    rejection_reasons = {
        None: "not_object",
        '{"evento_id": ': "not_object",
        '{"quantidade": "dois"}': "bad_field",
    }
    rejection_reasons['{"evento_id": 1}'] = "no_sale_time"
    first_batch = [
        message(1, 0),
        message(1, 0),
        message(2, 0),
        *({"corpo": body} for body in rejection_reasons),
    ]
    landing.ingest_queue(
        queue.deliver(*first_batch), path, dead_letter_path, run, max_rows_per_file=2
    )
    assert len(data_files(path)) == 2
    simulate_crash_before_last_commit(run)
    lake = landing.ingest_queue(
        queue.deliver(message(3, DAY)), path, dead_letter_path, run
    )
    assert_rows(
        lake.read().select("evento_id", "dt"),
        [(1, day(0)), (1, day(0)), (2, day(0)), (3, day(1))],
    )
    assert_rows(
        spark.read.parquet(dead_letter_path).select("corpo", "reason"),
        rejection_reasons.items(),
    )


def test_lake_written_by_two_streams_can_be_compacted(feed, path, tmp_path):
    for name in ("one", "other"):
        lake = landing.land_events(
            feed.deliver(make_event()), path, StreamRun(str(tmp_path / name))
        )
    compact(lake)
    assert (lake.read().count(), len(data_files(path))) == (3, 1)


def test_queue_ingestion_and_window_aggregation_resume_after_restart(
    spark, queue, path, run
):
    for batch in (
        [{"corpo": "cut o"}],
        [message(1, 0), message(2, 40)],
        [message(3, 1), message(4, DAY)],
    ):
        lake = DataLakeJob(spark, path, run).follow_queue(queue.deliver(*batch))
    assert_rows(
        lake.read().select("window_start", "qtd_eventos"), [(at(0), 2), (at(30), 1)]
    )
    assert {entry.name for entry in Path(path).iterdir()} == {
        "filas",
        "spark",
        "dead_letters",
    }


def test_rewriting_raw_lake_between_runs_does_not_change_windows(
    spark, feed, path, run
):
    job = DataLakeJob(spark, path, run, max_rows_per_file=1)
    job.follow_events(feed.deliver(make_event(1, cliente_id=7), make_event(2)))
    compact(job.raw)
    erase_ids(job.raw, make_df(spark, "cliente_id long", [(7,)]))
    job.follow_events(feed.deliver(make_event(3, sold=90)))
    lake = job.follow_events(feed.deliver(make_event(4)))
    assert_rows(lake.read(), [("Livros", at(0), at(30), 2, 10.0, 2, day(0))])
    assert job.raw.read().count() == 4


@pytest.mark.parametrize(
    ("owner", "method", "after"),
    [
        (DataLakeJob, "_record_step", 0),
        (Lake, "_overwrite", 0),
        (Lake, "_overwrite", 1),
    ],
    ids=["after landing", "while merging", "while compacting"],
)
def test_late_sales_are_counted_once_regardless_of_failure_point(
    spark, feed, path, run, owner, method, after
):
    expired_paths = []

    def run_job(*sales):
        maintenance_config = MaintenanceConfig(
            merge_late=True,
            compact_every=1,
            keep_from=day(0),
            expire=expired_paths.append,
        )
        return DataLakeJob(spark, path, run, upkeep=maintenance_config).follow_events(
            feed.deliver(*sales)
        )

    run_job(
        make_event(sold=-DAY),
        make_event(sold=0),
        make_event(sold=90),
        make_event(sold=None),
    )
    with interrupted(owner, method, after, seen_as=StreamingQueryException):
        run_job(
            make_event(sold=29),
            make_event(sold=1, categoria=None, valor_total=None),
            make_event(sold=30),
            make_event(sold=180),
        )
    compact(Lake(spark, f"{path}/filas"))
    run_job()
    assert_rows(
        spark.read.parquet(f"{path}/spark/dt={day(0)}").drop("window_end", "qtd_itens"),
        [
            ("Livros", at(0), 2, 10.0, 1),
            (None, at(0), 1, None, 1),
            ("Livros", at(30), 1, 5.0, 0),
        ]
        + [("Livros", at(90), 1, 5.0, 0)],
    )
    assert set(expired_paths) == {f"{path}/spark/dt={day(-1)}"}
    assert (
        spark.read.parquet(f"{path}/filas").count(),
        len(data_files(f"{path}/spark")),
    ) == (7, 2)


def test_redrive_ingests_each_recovered_message_once(spark, queue, path, run, tmp_path):
    time_field = '"data_venda": "2025-03-10T00:00:00"'
    bodies = {
        (1, 2): ' [{"valor_total": "1,505", "data_venda": 1741564800}] ',
        (1, 3): f"[{{{time_field}}}]",
        (1, 1): "cut o",
        (2, 1): f'{{"valor_total": "2,5", {time_field}}}',
        (3, 1): f"[{{{time_field}}}]",
        (3, 2): f"{{{time_field}}}",
        (4, 1): f"[[{{{time_field}}}]]",
        (5, 1): f"[{{{time_field}}}, {{{time_field}}}]",
        (6, 1): '{"data_venda": "1741564800"}',
        (7, 1): '{"data_venda": 10000000000}',
        (8, 1): f'{{"valor_total": "1.234,5", {time_field}}}',
    }
    rows = [
        {"mensagem_id": key, "tentativa": attempt, "corpo": body}
        for (key, attempt), body in bodies.items()
    ]
    dead_letters = DeadLetterStore(spark, str(tmp_path / "dead"))
    lake = landing.ingest_queue(
        queue.deliver(*rows), path, dead_letters.letters.path, run
    )
    dead_letter_files = data_files(dead_letters.letters.path)
    with interrupted(Lake, "append_once", after=1):
        dead_letters.redrive(lake)
    for _ in range(2):
        dead_letters.redrive(lake)
    assert_rows(
        dead_letters.recovered().select(
            "mensagem_id", "tentativa", "valor_total", "data_venda", "repairs"
        ),
        [
            (1, 2, Decimal("1.51"), at(0), "array,comma,epoch"),
            (2, 1, Decimal("2.5"), at(0), "comma"),
        ],
    )
    assert (
        lake.read().count() == 3
        and data_files(dead_letters.letters.path) == dead_letter_files
    )


def test_daily_check_reports_columns_per_sink_partition(spark, feed, path, run):
    def write_to_sink(sale, *extra_columns):
        sales = feed.deliver(sale).select(
            "quantidade", "valor_total", "data_venda", *extra_columns
        )
        return run.into_lake(with_partition_date(sales), path)

    write_to_sink(make_event())
    raw = write_to_sink(make_event(sold=DAY), "categoria").as_stored()
    empty_window_lake = Lake(
        spark,
        f"{path} none",
        with_partition_date(window_totals(events(spark, [])), "window_start").schema,
    )
    base_columns = "quantidade,valor_total,data_venda"
    expected = [(day(0), base_columns), (day(1), f"{base_columns},categoria")]
    assert_rows(
        daily_check(raw, empty_window_lake).select("dt", "column_names"), expected
    )


def test_redelivered_events_are_deduplicated_regardless_of_delay(feed, path, run):
    sales = [make_event(1), make_event(2, sold=None, categoria=None), make_event(None)]
    landing.ingest_deduplicated(feed.deliver(*sales, *sales), path, run)
    simulate_crash_before_last_commit(run)
    redelivered_sales = [{**sale, "recebido_em": at(400 * DAY)} for sale in sales]
    lake = landing.ingest_deduplicated(
        feed.deliver(*redelivered_sales, make_event(1, quantidade=2)), path, run
    )
    expected = [(1, 1, day(0)), (1, 2, day(0)), (2, 1, None), (None, 1, day(0))]
    assert_rows(lake.read().select("evento_id", "quantidade", "dt"), expected)


def test_session_continues_across_restart_and_exact_gap_boundary(feed, path, run):
    windows.stream_sessions(
        feed.deliver(make_event(sold=0), make_event(sold=9 * DAY, cliente_id=None)),
        path,
        run,
    )
    later_events = [
        make_event(sold=1_800),
        make_event(sold=3_600.000001),
        make_event(sold=3_660, cliente_id=11),
    ]
    lake = windows.stream_sessions(feed.deliver(*later_events), path, run)
    assert_rows(lake.read().drop("dt"), [(10, at(0), at(3_600), 2, 10.0, 2)])


def test_stream_lookup_without_history_is_salted_and_counts_each_sale_once(
    spark, feed, path, run, large_tables
):
    customers = make_df(spark, "cliente_id long, uf string", [(10, "SP")])
    categories = make_df(spark, schemas.CATEGORY_SCHEMA, [("Livros", "Lazer")])
    sales = feed.deliver(
        *[make_event(event_id) for event_id in range(50)],
        make_event(cliente_id=None),
        make_event(sold=DAY),
    )
    assert (
        "_lane"
        in lookup(sales, customers, "cliente_id")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    lake = windows.stream_state_and_department_totals(
        sales, customers, categories, path, run
    )
    assert_rows(
        lake.read().select("uf", "departamento", "qtd_eventos"),
        [("SP", "Lazer", 50), (None, "Lazer", 1)],
    )


def test_enriched_totals_do_not_replicate_full_customer_table_in_shuffle(
    spark, retail_dir, large_tables
):
    with shuffle_writes(spark) as shuffle_metrics:
        totals = stream_enriched_window_sales(spark, retail_dir)
    assert_matches_sql(totals, retail_dir, STREAM_ENRICHED_WINDOW_SALES_SQL)
    num_sales, num_customers = (
        table.read(spark, retail_dir).count() for table in (EVENTS, CUSTOMERS)
    )
    # Each sale goes through two joins and the aggregation. The customer table is joined in both the
    # sales micro-batch and the final micro-batch that closes the windows.
    assert shuffle_metrics["rows"] < 3 * num_sales + totals.count() + 3 * num_customers


@pytest.mark.parametrize("look_ahead", [False, True])
def test_enriched_totals_handle_null_duplicate_and_unmatched_keys_across_restart(
    spark, feed, path, run, large_tables, look_ahead
):
    customer_rows = [(10, "SP"), (11, "RJ"), (11, None), (None, "MG")]
    customers = make_df(spark, "cliente_id long, uf string", customer_rows)
    categories = make_df(spark, schemas.CATEGORY_SCHEMA, [("Livros", "Lazer")])

    def run_job(*sales):
        stream = feed.deliver(*sales)
        return windows.stream_state_and_department_totals(
            stream, customers, categories, path, run, look_ahead=look_ahead
        )

    run_job()
    run_job(
        *[make_event()] * 50,
        make_event(cliente_id=11),
        make_event(cliente_id=None),
        make_event(categoria=None),
        make_event(sold=None),
    )
    simulate_crash_before_last_commit(run)
    run_job(make_event(cliente_id=99), make_event(sold=DAY))
    lake = run_job(make_event(), make_event(sold=2 * DAY))
    first_hour = [
        ("SP", "Lazer", 50),
        ("RJ", "Lazer", 1),
        (None, "Lazer", 3),
        ("SP", None, 1),
    ]
    expected = [(at(0), *row) for row in first_hour] + [(at(DAY), "SP", "Lazer", 1)]
    assert_rows(
        lake.read().select("window_start", "uf", "departamento", "qtd_eventos"),
        expected,
    )


def test_look_ahead_previews_only_pending_input(spark, feed, path, run):
    def preview_pending_input(run):
        rate_limited_stream = read_parquet_stream(
            spark, feed.path, feed.schema, max_files_per_batch=1
        ).select("evento_id")
        return run.look_ahead(
            rate_limited_stream, lambda df: df if df.isStreaming else materialize(df)
        )

    assert preview_pending_input(run).isStreaming
    feed.deliver(make_event(1))
    sales = feed.deliver(make_event(2))
    assert preview_pending_input(StreamRun(run.checkpoint, every_seconds=1)).isStreaming
    assert_rows(preview_pending_input(run), [(1,), (2,)])
    windows.stream_window_totals(sales, path, run)
    sales = feed.deliver(make_event(3))
    assert_rows(preview_pending_input(run), [(3,)])
    windows.stream_window_totals(sales, path, run)
    simulate_crash_before_last_commit(run)
    feed.deliver(make_event(4))
    assert preview_pending_input(run).isStreaming


def test_replayed_batch_is_not_double_counted(feed, path, run):
    tables.stream_product_totals(
        feed.deliver(make_event(sold=5), make_event(produto_id=None, sold=None)),
        path,
        run,
    )
    simulate_crash_before_last_commit(run)
    table = tables.stream_product_totals(feed.deliver(make_event(sold=-DAY)), path, run)
    assert_rows(
        table.read(),
        [
            (20, 2, Decimal(10), 2, at(-DAY), at(5)),
            (None, 1, Decimal(5), 1, None, None),
        ],
    )


def test_product_totals_write_one_file_per_bucket(feed, path, run):
    tables.stream_product_totals(
        feed.deliver(*[make_event(produto_id=key) for key in range(500)]), path, run
    )
    assert len(data_files(path)) == NUM_BUCKETS


def test_cancellations_match_sales_regardless_of_arrival_order(
    spark, feed, path, run, tmp_path
):
    def make_cancellation(adjustment_id, event_id, second):
        return {
            "ajuste_id": adjustment_id,
            "operacao": "D",
            "ajustado_em": at(second),
            "evento_id": event_id,
        }

    change_log = FileStreamSource(
        spark, tmp_path / "log", schemas.SALE_ADJUSTMENT_SCHEMA
    )
    cancellations.stream_quick_cancellations(
        feed.deliver(make_event(1)),
        change_log.deliver(make_cancellation(7, 2, 3_600)),
        path,
        run,
    )
    simulate_crash_before_last_commit(run)
    cancellations.stream_quick_cancellations(
        feed.deliver(make_event(5)),
        change_log.deliver(make_cancellation(6, 6, 0)),
        path,
        run,
    )
    assert all(
        compact(Lake(spark, f"{run.checkpoint}/{side}"))
        for side in ("sales", "cancellations")
    )
    simulate_crash_before_last_commit(run)
    later_cancellations = [
        make_cancellation(7, 2, 3_600),
        make_cancellation(8, 1, 0),
        make_cancellation(9, 1, 3_600.000001),
    ]
    lake = cancellations.stream_quick_cancellations(
        feed.deliver(make_event(2), make_event(2)),
        change_log.deliver(*later_cancellations),
        path,
        run,
    )
    assert_rows(lake.read().select("evento_id", "ajuste_id"), [(1, 8), (2, 7), (2, 7)])


def test_stale_changes_do_not_override_newer_updates_or_deletes(
    spark, path, run, tmp_path
):
    def make_change(change_id, operation, second, customer_id, uf=None):
        return change_id, operation, at(second), customer_id, None, None, None, uf, None

    change_log = FileStreamSource(
        spark, tmp_path / "log", schemas.CUSTOMER_CHANGE_SCHEMA
    )
    snapshot_df = make_df(
        spark,
        schemas.CUSTOMER_SCHEMA,
        [(key, None, None, None, "SP", None, at(0)) for key in (1, 2)],
    )
    replica = tables.CustomerReplica(spark, path)
    replica.load(snapshot_df)
    replica.follow(
        change_log.deliver(
            make_change(5, "D", 50, 1), make_change(6, "U", 50, 2, "RJ")
        ),
        run,
    )
    simulate_crash_before_last_commit(run)
    replica.load(snapshot_df)
    older_changes = [
        make_change(1, "U", 9, 1, "BA"),
        make_change(2, "U", 50, 2, "BA"),
        make_change(3, "U", 9, 3, "AM"),
    ]
    replica.follow(change_log.deliver(*older_changes), run)
    assert_rows(replica.read().select("cliente_id", "uf"), [(2, "RJ"), (3, "AM")])


def test_running_job_ingests_new_files_until_stopped(spark, feed, path, run):
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            landing.land_events,
            feed.deliver(make_event(1)),
            path,
            StreamRun(run.checkpoint, every_seconds=1),
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        feed.deliver(make_event(2))
        query.processAllAvailable()
        query.stop()
    assert_rows(job.result().read().select("evento_id"), [(1,), (2,)])


def test_job_leaves_spark_session_config_unchanged(spark, feed, path, run):
    original_conf = spark.conf.getAll
    windows.stream_window_totals(feed.deliver(make_event()), path, run)
    assert spark.conf.getAll == original_conf
