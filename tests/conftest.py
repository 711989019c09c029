import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Reports are compared with values for this date.
os.environ["GOLDLEAF_REPORT_DATE"] = "2026-01-01"
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)

SILVER_NAMES = ["customers", "products", "sales", "demographics", "locations", "categories"]


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="goldleaf-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("goldleaf-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def warehouse_sql(spark):
    """DuckDB connection to a folder's raw tables, its silver tables and its star schema."""
    from goldleaf.plans.context import open_star
    from helpers import RAW_TABLES, duck

    opened = {}

    def connect(root):
        if root not in opened:
            star = open_star(spark, root)
            tables = {f"silver_{name}": getattr(star.silver, name) for name in SILVER_NAMES}
            tables |= {"dim_customers": star.dim_customers, "dim_products": star.dim_products, "fact_sales": star.fact_sales()}
            opened[root] = duck(root, RAW_TABLES)
            for name, frame in tables.items():
                opened[root].register(name, frame.toArrow())
        return opened[root]

    return connect


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="goldleaf-case-")
