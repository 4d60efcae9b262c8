from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tallyhouse.operators.countries import CountryCodes
from tallyhouse.sinks.merge import runs_table_name
from tallyhouse.streaming import incidents, indicators, quakes, runner
from tallyhouse.streaming.corrections import signed_changes
from tests.helpers import arrow_table, assert_rows, frame, rows_scanned

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def codes(spark):
    countries = [(1, "OM", "Oman", "OMN"), (2, "QA", "Qatar", "QAT")]
    return CountryCodes(
        frame(spark, "id int, iso string, name string, iso3 string", countries),
        frame(spark, "canonical_name string, alias_name string", []),
    )


@pytest.fixture
def stream(spark, tmp_path, warehouse, monkeypatch):
    """Return a function that runs a streaming job with one micro-batch per input batch.

    A failure is injected right after the second batch publishes the output table (or `dies_at`),
    before the checkpoint is committed. The job is then restarted and replays that batch.
    """

    def run_with_restart(job, schema, table, batches, *job_args, dies_at=None):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_no, rows in enumerate(batches):
            pq.write_table(
                arrow_table(schema, rows), landing_dir / f"{batch_no}.parquet"
            )
        original_publish = warehouse.publish
        publish_counter = count(1)

        def publish_and_fail(name, version):
            original_publish(name, version)
            if (
                name in (dies_at or table, runs_table_name(table))
                and next(publish_counter) == 2
            ):
                raise OSError("dying on purpose")

        def run_job():
            stream_df = runner.read_landing_stream(
                spark, str(landing_dir), schema, bytes_per_batch=1
            )
            runner.run_available_now(spark, job(stream_df, warehouse, *job_args))

        monkeypatch.setattr(warehouse, "publish", publish_and_fail)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            run_job()
        run_job()
        return warehouse.read(table)

    return run_with_restart


def make_incident(
    eventid, date_parts, received_day=1, country="Oman", group="G", killed=1.0
):
    return (
        eventid,
        *date_parts,
        country,
        group,
        killed,
        None,
        datetime(2023, 1, received_day),
    )


def export(file_id, landed_day, *records):
    lines = [
        f"0,{time},{code},1,2,3,{magnitude},5,true,x"
        for time, code, magnitude in records
    ]
    return (
        file_id,
        f"{file_id}.csv",
        datetime(2022, 3, landed_day),
        "\n".join(["header", *lines]),
    )


# The record with a magnitude of n/a is synthetic.
EXPORTS = [
    [export(1, 9, ("2022-03-01 10:00:00", "a", 4.0), ("2022-03-01 10:00:00", "a", ""))],
    [
        export(
            2,
            2,
            ("2022-03-01 10:00:00", "a", 6.0),
            ("2022-03-02 01:00:00+03:00", "b", 1.0),
        )
    ],
    [export(3, 2, ("2022-03-02 00:00:00", "b", 2.0), ("", "", 3.0), ("", "c", "n/a"))],
]


def test_catalogue_keeps_latest_record_per_event(stream, warehouse):
    catalogue_df = stream(
        quakes.maintain_catalogue, quakes.SCHEMA, quakes.CATALOGUE, EXPORTS
    )
    assert_rows(
        catalogue_df.select("event_code", "magnitude", "file_id"),
        [("a", None, 1), ("b", 2.0, 3)],
    )
    rejected_df = warehouse.read(quakes.REJECTED_RECORDS).select("origin", "reason")
    assert_rows(rejected_df, [("3.csv", "invalid magnitude")])


def test_daily_totals_deduplicate_earthquakes_per_day(stream):
    totals_df = stream(
        quakes.maintain_daily_totals, quakes.SCHEMA, quakes.DAILY_TOTALS, EXPORTS
    )
    assert_rows(
        totals_df, [(date(2022, 3, 1), 4, 2, 6.0, 2), (date(2022, 3, 2), 1, 1, 2.0, 0)]
    )


@pytest.mark.parametrize("dies_at", [None, "state.incident_monthly"])
def test_corrections_retract_previous_contributions(stream, codes, dies_at):
    batches = [
        [
            make_incident(1, (2020, 1, 5), killed=INF),
            make_incident(2, (2020, 1, 0), 5, killed=0.1),
        ],
        [
            make_incident(1, (2020, 2, 5), 2, "Qatar", killed=NAN),
            make_incident(-3, (1, 3, 1)),
        ],
        [
            make_incident(2, (2020, 6, 1), 4),
            make_incident(-3, (1, 13, 1), 2),
            make_incident(2**62, (1, 1, 1), 1, "?"),
        ],
    ]
    job = incidents.maintain_monthly_totals
    table = incidents.MONTHLY_TOTALS
    expected = [
        ("OMN", date(2020, 1, 1), 1, 0.1, 0.0),
        ("QAT", date(2020, 2, 1), 1, 0.0, 0.0),
        (None, date(1, 1, 1), 1, 1.0, 0.0),
    ]
    assert_rows(
        stream(job, incidents.SCHEMA, table, batches, codes, dies_at=dies_at), expected
    )


def test_small_batch_scans_few_contributions_and_cleans_up_temp_dirs(
    spark, tmp_path, warehouse, codes, monkeypatch
):
    def spy_signed_changes(incoming_df, previous_df, *columns):
        scanned_counts.append(rows_scanned(previous_df))
        return signed_changes(incoming_df, previous_df, *columns)

    landing_dir = str(tmp_path / "landing")
    shared_dir = tmp_path / "shared"
    scanned_counts = []
    monkeypatch.setattr(incidents, "signed_changes", spy_signed_changes)
    monkeypatch.setattr("tallyhouse.storage.shared_root", lambda spark: str(shared_dir))
    template_df = frame(spark, incidents.SCHEMA, [make_incident(0, (2020, 1, 1))])
    history_df = template_df.withColumn(
        "eventid", expr("explode(sequence(1L, 1000000L))")
    )
    corrections = [
        make_incident(eventid, (2020, 2, 1), 2) for eventid in (5, 500_000, 2_000_000)
    ]
    for batch_df in (history_df, frame(spark, incidents.SCHEMA, corrections)):
        batch_df.write.parquet(landing_dir, mode="append")
        stream_df = runner.read_landing_stream(spark, landing_dir, incidents.SCHEMA)
        runner.run_available_now(
            spark, incidents.maintain_monthly_totals(stream_df, warehouse, codes)
        )

    assert 2 <= scanned_counts[1] < 50_000
    assert_rows(
        warehouse.read(incidents.MONTHLY_TOTALS).select("incidents"), [(999_998,), (3,)]
    )
    assert not any(shared_dir.iterdir())


def test_late_arriving_incident_merges_two_waves(stream):
    batches = [
        [
            make_incident(1, (2020, 1, 1)),
            make_incident(1, (2020, 3, 1), 2),
            make_incident(9, (2010, 1, 1)),
        ],
        [
            make_incident(2, (2020, 4, 1)),
            make_incident(3, (2020, 2, 0)),
            make_incident(4, (2020, 1, 1), group="H"),
        ],
        [
            make_incident(5, (2020, 1, 31)),
            make_incident(6, (2020, 1, 1), group="Unknown"),
        ],
    ]
    expected = [
        ("G", date(2010, 1, 1), date(2010, 1, 1), 1),
        ("G", date(2020, 1, 1), date(2020, 3, 1), 2),
        ("G", date(2020, 4, 1), date(2020, 4, 1), 1),
        ("H", date(2020, 1, 1), date(2020, 1, 1), 1),
    ]
    assert_rows(
        stream(incidents.maintain_waves, incidents.SCHEMA, incidents.WAVES, batches),
        expected,
    )


def test_wave_batch_reads_and_writes_only_affected_year_partitions(
    spark, tmp_path, warehouse, monkeypatch
):
    def process_batch(batch_no, *days):
        rows = [make_incident(eventid, day) for eventid, day in enumerate(days)]
        pq.write_table(
            arrow_table(incidents.SCHEMA, rows), landing_dir / f"{batch_no}.parquet"
        )
        stream_df = runner.read_landing_stream(
            spark, str(landing_dir), incidents.SCHEMA
        )
        runner.run_available_now(spark, incidents.maintain_waves(stream_df, warehouse))
        return set(warehouse.current(incidents.WAVES).folders)

    def spy_scan(version):
        if version.base.startswith("state."):
            scanned_years.update(folder[-4:] for folder in version.folders)
        return original_scan(version)

    (landing_dir := tmp_path / "landing").mkdir()
    before = process_batch(
        1, (1995, 5, 1), (2000, 12, 20), (2001, 1, 5), (2001, 8, 1), (2010, 1, 1)
    )
    original_scan = warehouse.scan
    scanned_years = set()
    monkeypatch.setattr(warehouse, "scan", spy_scan)
    after = process_batch(2, (2001, 2, 4))
    assert scanned_years == {"2000", "2001"} and {
        folder[-4:] for folder in before ^ after
    } == {"2001"}
    assert process_batch(3, (2001, 0, 0)) == after
    expected = [
        ("G", date(1995, 5, 1), date(1995, 5, 1), 1),
        ("G", date(2000, 12, 20), date(2001, 2, 4), 3),
        ("G", date(2001, 8, 1), date(2001, 8, 1), 1),
        ("G", date(2010, 1, 1), date(2010, 1, 1), 1),
    ]
    assert_rows(warehouse.read(incidents.WAVES), expected)


def test_older_and_missing_readings_do_not_overwrite_latest(spark, stream, codes):
    def make_batch(date_label, oman_value, qatar_value):
        headers = [["Oman", "Theft"], ["Qatar", "Theft"], ["Oman", "Unlisted"]]
        dims = ["country", "indicator"]
        cells = [[oman_value, qatar_value, 1.0]]
        return [(1, "crime", datetime(2023, 1, 1), dims, headers, [date_label], cells)]

    batches = [
        make_batch("2020-01-01", 2.5, 1.0),
        make_batch(None, NAN, 0.0),
        make_batch("2019-01-01", 9.0, 9.0),
    ]
    allowlist_df = frame(
        spark, "dataset string, indicator string", [("crime", "Theft")]
    )
    job = indicators.maintain_latest_readings
    table = indicators.LATEST_READINGS
    expected = [
        ("crime", "OMN", "Oman", "Theft", date(2020, 1, 1), 3.0),
        ("crime", "QAT", "Qatar", "Theft", None, 0.0),
    ]
    assert_rows(
        stream(job, indicators.SCHEMA, table, batches, codes, allowlist_df), expected
    )
