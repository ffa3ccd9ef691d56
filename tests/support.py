"""Test helpers for building small extracts and comparing results."""

import inspect
import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
}


def at(text):
    """Parse a full ISO timestamp, or 'MM-DD HH:MM' with the year defaulting to 2024."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2024-{text}")


def arrow_table(table_name, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_extract(extract_dir, **tables):
    """Write each source table as one Parquet file. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])),
            Path(extract_dir) / f"{name}.parquet",
        )
    return str(extract_dir)


def sql(extract_dir, statement):
    """Run DuckDB SQL against the tables of an extract and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(extract_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def as_multiset(rows):
    """Return rows as a multiset for order-insensitive comparison, rounding floats to 9 decimals."""
    rows = rows if isinstance(rows, list) else collect_tuples(rows)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def dump_database(database):
    """Return each table's rows as a multiset, keyed by table name."""
    return {name: as_multiset(database.read(name)) for name in database.tables}


def get_physical_plan(df):
    """Return the physical plan as text. Once the DataFrame has run, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_cases(request, run_case):
    """Call `run_case` concurrently for each selected test in the module that uses the fixture.

    A job on small tables uses only one or two cores, so this speeds up the suite considerably.
    `run_case` receives each test's parameters. Returns completed futures keyed by those parameters.
    """
    param_names = list(inspect.signature(run_case).parameters)
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    dependent_tests = [
        item for item in module_tests if request.fixturename in item.fixturenames
    ]
    cases = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in dependent_tests
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(run_case, *case) for case in cases}
