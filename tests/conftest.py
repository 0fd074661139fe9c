import pytest

from crawlmill.session import build_session
from crawlmill.sources.tables import SCHEMAS
from tests.odd_crawl import generate_edge_case_crawl
from tests.support import sample_tables_dir, write_parquet

# Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone; this one has a DST change during the crawl.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _store(tmp_path_factory, name, tables):
    folder = tmp_path_factory.mktemp(name)
    for table, schema in SCHEMAS.items():
        write_parquet(folder / f"{table}.parquet", schema, tables.get(table, []))
    return str(folder)


@pytest.fixture(scope="session")
def sample():
    return sample_tables_dir()


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return _store(tmp_path_factory, "odd", generate_edge_case_crawl())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return _store(tmp_path_factory, "empty", {})


@pytest.fixture(params=["sample", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)
