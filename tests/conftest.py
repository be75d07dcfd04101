import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tripweave.schema import RAW_COLUMNS, STORED_SCHEMA


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripweave-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-")


# Hand-made landed rows covering empty days, duplicates, box edges, a year end,
# an apostrophe, a null region and a ranking tie. Made up for the tests.
EDGE_CSV = """region,origin_coord,destination_coord,datetime,datasource
A,POINT (9.5 15),POINT (10.5 15),06-01-24 23:59,s1
A,POINT (9 10),POINT (11 20),07-01-24 00:00,s1
A,POINT (9 10),POINT (11 20),07-01-24 00:00,s1
A,POINT (10 15),POINT (12 15),09-01-24 08:00,s2
A,POINT (10 15),POINT (10 16),13-01-24 08:00,s2
A,POINT (10 15),POINT (10 15),,s3
B,POINT (12 15),POINT (10 15),31-12-23 10:00,s2
B,POINT (10 15),POINT (10 15),01-01-24 10:00,s3
O'Hare,POINT (-87.9 41.9),POINT (-87.6 41.8),20-01-24 10:00,s4
O'Hare,POINT (-87.9 41.9),,21-01-24 10:00,s1
,POINT (10 15),POINT (10 15),07-01-24 10:00,s4
"""


def edge_raw(spark):
    import csv
    import io

    rows = list(csv.reader(io.StringIO(EDGE_CSV)))[1:]
    data = [tuple(v if v != "" else None for v in r) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_COLUMNS))


@pytest.fixture()
def edge_trips(spark):
    from tripweave.operators.normalize import normalize_trips

    return normalize_trips(edge_raw(spark))


def make_trips(spark, rows):
    return spark.createDataFrame(rows, STORED_SCHEMA)
