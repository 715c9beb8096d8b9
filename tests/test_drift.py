"""Schema drift tests on synthetic data: extra, reordered, mixed-case and string-typed columns."""

import math
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cartwright.sources.feeds import ADDRESSES
from tests.comparison import rows_of
from tests.feeds import NOON, DST_GAP_TIME

MICROSECOND_TIMESTAMP = DST_GAP_TIME.replace(microsecond=120)
DRIFTED_ADDRESSES = {
    "note": ["x", "y", "z"],
    "P_POSTALCODE": ["01-002", "03", "04"],
    "P_REGION": pa.array([5, 5, 5], pa.int32()),
    "MODIFIEDTS": ["2023-03-12 02:30:00.000120", "2022-05-20 12:00:00", "12/03/2023"],
    "CreatedTS": [DST_GAP_TIME.replace(tzinfo=UTC)] * 3,
    "PK": ["1", "2", "3"],
}


def test_parquet_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    pq.write_table(pa.table(DRIFTED_ADDRESSES), tmp_path / "addresses.parquet")
    assert rows_of(ADDRESSES.read(spark, str(tmp_path))) == [
        (1, DST_GAP_TIME, MICROSECOND_TIMESTAMP, 5, "01-002"),
        (2, DST_GAP_TIME, NOON, 5, "03"),
        (3, DST_GAP_TIME, None, 5, "04"),
    ]
