import os

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripweave.operators import normalize, rankings, weekly
from tripweave.plans import jobs
from tripweave.sources import tables
from tripweave.streaming import jobs as streams
from tripweave.streaming.changelog import compact_changelog
from tripweave.streaming.sources import stream_landed_rows, stream_landing_csv, stream_trips_table


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_trips(spark, workdir, parts=3):
    """The trips table written as several files, appended in turns."""
    trips = jobs.read_trips(spark, tables_dir("odd"))
    chunks = trips.randomSplit([1.0] * parts, seed=7)
    return trips, chunks, f"{workdir}/source"


def test_running_aggregates_survive_restarts(spark, workdir):
    trips, chunks, source = _split_trips(spark, workdir)
    for i, chunk in enumerate(chunks):
        tables.append_trips(chunk, source, load_id=f"{i:03d}")
        for start, read, key in (
            (streams.region_frequency_stream, streams.read_region_frequency, "freq"),
            (streams.datasource_latest_stream, streams.read_datasource_latest, "latest"),
        ):
            start(stream_trips_table(spark, source, 1), f"{workdir}/{key}", f"{workdir}/{key}-ck")
        if i == 0:
            # A snapshot taken mid-way; later epochs must still win over it.
            compact_changelog(spark, f"{workdir}/freq", ["region"])
    # A run with nothing new changes nothing.
    streams.region_frequency_stream(stream_trips_table(spark, source), f"{workdir}/freq", f"{workdir}/freq-ck")
    assert as_set(streams.read_region_frequency(spark, f"{workdir}/freq")) == as_set(rankings.region_frequency(trips))
    compact_changelog(spark, f"{workdir}/freq", ["region"])
    assert as_set(streams.read_region_frequency(spark, f"{workdir}/freq")) == as_set(rankings.region_frequency(trips))
    assert as_set(streams.read_datasource_latest(spark, f"{workdir}/latest")) == as_set(rankings.datasource_latest(trips))


def test_weekly_stream_accepts_late_rows(spark, workdir):
    trips, _, source = _split_trips(spark, workdir)
    region = "Velmora"
    # Newest trips arrive first, the oldest weeks last.
    newer = trips.where(F.col("datetime") >= "2023-01-01")
    older = trips.where((F.col("datetime") < "2023-01-01") | F.col("datetime").isNull())
    for i, part in enumerate((newer, older)):
        tables.append_trips(part, source, load_id=f"{i:03d}")
        streams.weekly_region_stream(stream_trips_table(spark, source), region, f"{workdir}/w", f"{workdir}/w-ck")
    got = as_set(streams.read_weekly_region(spark, f"{workdir}/w"))
    assert got == as_set(weekly.weekly_average(trips, region=region, ordered=False))


def test_landing_ingest_loads_each_file_once(spark, workdir):
    header = "region,origin_coord,destination_coord,datetime,datasource\n"
    landing_dir = f"{workdir}/landing"

    def land(name, lines):
        path = f"{landing_dir}/incoming/2023/01/05/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(header + "".join(lines))

    def run():
        streams.ingest_landing_stream(stream_landing_csv(spark, landing_dir), f"{workdir}/trips", f"{workdir}/ck")
        return tables.read_trips_table(spark, f"{workdir}/trips").count()

    land("a.csv", ["A,POINT (1 2),POINT (3 4),05-01-23 07:00,s1\n"] * 2)
    assert run() == 2
    assert run() == 2
    land("a-retry.csv", ["A,POINT (1 2),POINT (3 4),05-01-23 07:00,s1\n"] * 2)
    land("b.csv", ["B,POINT (x y),,junk,s2\n"])
    assert run() == 5
    bad = tables.read_trips_table(spark, f"{workdir}/trips").where(F.col("region") == "B").first()
    assert bad["origin_lat"] is None and bad["datetime"] is None


def test_continuous_ingest_stops_and_resumes(spark, workdir):
    header = "region,origin_coord,destination_coord,datetime,datasource\n"
    landing_dir = f"{workdir}/landing"

    def land(name, n):
        path = f"{landing_dir}/{name}"
        os.makedirs(landing_dir, exist_ok=True)
        with open(path, "w") as fh:
            fh.write(header + "A,POINT (1 2),POINT (3 4),05-01-23 07:00,s1\n" * n)

    land("a.csv", 3)
    query = streams.ingest_landing_stream(
        stream_landing_csv(spark, landing_dir), f"{workdir}/trips", f"{workdir}/ck", trigger="1 second"
    )
    try:
        query.processAllAvailable()
        land("b.csv", 4)
        query.processAllAvailable()
    finally:
        query.stop()
    land("c.csv", 5)
    streams.ingest_landing_stream(stream_landing_csv(spark, landing_dir), f"{workdir}/trips", f"{workdir}/ck")
    assert tables.read_trips_table(spark, f"{workdir}/trips").count() == 12


def test_batch_and_stream_tables_read_together(spark, workdir):
    header = "region,origin_coord,destination_coord,datetime,datasource\n"
    os.makedirs(f"{workdir}/landing", exist_ok=True)
    with open(f"{workdir}/landing/a.csv", "w") as fh:
        fh.write(header + "A,POINT (1 2),POINT (3 4),05-01-23 07:00,s1\n")
    streams.ingest_landing_stream(stream_landing_csv(spark, f"{workdir}/landing"), f"{workdir}/stream", f"{workdir}/ck")
    batch = tables.read_trips_table(spark, f"{workdir}/stream")
    tables.append_trips(batch, f"{workdir}/batch")
    assert tables.read_trips_tables(spark, f"{workdir}/batch", f"{workdir}/stream").count() == 2
