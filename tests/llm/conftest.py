"""Generated corpus fixture for the query tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder(sample_folder, tmp_path_factory):
    """1,000 generated documents and their labels, with nulls injected into every column except the ID."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels"):
        table = pq.read_table(f"{sample_folder}/{name}.parquet")
        rows = table.to_pylist()
        for offset, column in enumerate(table.column_names[1:]):
            for row in rows[offset::61]:
                row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)
