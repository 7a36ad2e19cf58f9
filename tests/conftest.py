import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmatch.session import build_session
from shelfmatch.sources import files
from shelfmatch.sources.tables import SCHEMAS
from tests import shops

FAST_STARTUP_JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Xms2g",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Compilation and planning dominate on tiny tables; these settings reduce that overhead.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def shop_dir(sample_dir, tmp_path_factory):
    """Write the smallest sample tables with edge-case rows added."""
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    return shops.write(tmp_path_factory.mktemp("shop"), tables, shops.edge_case_rows())


@pytest.fixture(scope="session")
def toy_dir(tmp_path_factory):
    """Write a synthetic shop dataset with known user preferences and the same edge-case rows."""
    return shops.write(
        tmp_path_factory.mktemp("toy"), shops.toy_rows(), shops.edge_case_rows()
    )


@pytest.fixture
def settings(spark):
    """Override Spark session configs for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_cells(settings):
    """Force the cell-based search plan even on small inputs."""
    limits = {"maxScanQueries": 0, "cellRows": 48, "leafRows": 12}
    settings(
        {f"spark.shelfmatch.search.{name}": limit for name, limit in limits.items()}
    )


@pytest.fixture
def as_if_huge(settings, many_cells):
    """Lower all size thresholds so small tables use the query plans for large ones."""
    settings(
        {
            "spark.shelfmatch.maxBroadcastBytes": -1,
            "spark.shelfmatch.search.maxPackedFeatures": 60,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def stopped_at(monkeypatch):
    """Inject and expect a write failure at the given path, after the data files but before the commit marker."""
    original_touch = files.touch
    failing_prefixes = set()

    def failing_touch(spark, location):
        if location.startswith(tuple(failing_prefixes)):
            raise OSError("simulated stop")
        original_touch(spark, location)

    @contextmanager
    def inject_failure(path):
        failing_prefixes.add(str(path))
        with pytest.raises(Exception, match="simulated stop"):
            yield
        failing_prefixes.remove(str(path))

    monkeypatch.setattr(files, "touch", failing_touch)
    return inject_failure


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run a check concurrently for all selected ``name`` parameters of a test, reporting each case separately.

    Jobs on tiny tables mostly wait on query planning, so this speeds up the suite considerably.
    """

    def run(check, name):
        test_func = request.function
        if test_func not in outcomes:
            case_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(4) as pool:
                outcomes[test_func] = {
                    case_name: pool.submit(check, case_name) for case_name in case_names
                }
        outcomes[test_func][name].result()

    return run
