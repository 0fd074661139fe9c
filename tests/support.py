"""Helpers for comparing results and for building small tables."""

import math
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlmill.sources.tables import SCHEMAS


def sample_tables_dir(scale="sf0.01"):
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def run_sql(tables_dir, sql):
    """Run a DuckDB query over the tables in ``tables_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(tables_dir, sql):
    return run_sql(tables_dir, sql)[1]


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = Counter(collect_rows(df)), Counter(map(tuple, expected))
    extra, missing = (
        sorted((left - right).elements(), key=_without_floats)
        for left, right in ((actual, expected), (expected, actual))
    )
    matches = len(extra) == len(missing) and all(map(_nearly_equal, extra, missing))
    assert (
        matches
    ), f"{len(extra)} unexpected: {extra[:5]}; {len(missing)} missing: {missing[:5]}"


def assert_matches_sql(df, tables_dir, sql):
    columns, expected = run_sql(tables_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def _without_floats(row):
    return repr([value for value in row if not isinstance(value, float)])


def _nearly_equal(left, right):
    return len(left) == len(right) and all(
        math.isclose(a, b) if isinstance(a, float) and isinstance(b, float) else a == b
        for a, b in zip(left, right)
    )


def table(spark, name, columns, rows):
    """Build a table from a subset of its columns. ``line_no`` is generated; the rest are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    records = [
        {"line_no": line_no, **dict(zip(columns.split(), row, strict=True))}
        for line_no, row in enumerate(rows, 1)
    ]
    padded_rows = [
        [record.get(column) for column in schema.names] for record in records
    ]
    return make_df(spark, SCHEMAS[name], padded_rows)


def make_df(spark, schema, rows):
    """Create a DataFrame by passing an Arrow table to the JVM, so no task needs a Python worker."""
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(schema, rows), path)


def _arrow_table(schema, rows):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def write_lines(path, lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_sorted_lines(directory):
    """Return the sorted lines of all text part files in ``directory``."""
    text = "".join(
        part.read_text(encoding="utf-8") for part in Path(directory).glob("part-*")
    )
    return sorted(text.split("\n")[:-1])


def count_scanned_rows(df):
    """Run the query and count the rows output by its Parquet scans, before downstream filters."""

    def sum_scan_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


@contextmanager
def stage_metrics(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_id = get_last_execution_id() + 1
    yield plans
    executions = [
        status_store.execution(execution_id)
        for execution_id in range(first_id, get_last_execution_id() + 1)
    ]
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
