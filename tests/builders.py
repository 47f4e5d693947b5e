"""Building small input tables. All names and addresses in the tests are made up."""

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.storage.locations import Location

START_TIME = datetime(2025, 3, 1)
FILM_COLUMNS = (("name", "string"), ("lead_actor", "string"), ("rating", "int64"))

_TEXT = pa.string()
_TEXTS = pa.list_(pa.string())
_ID = pa.int64()
_TIME = pa.timestamp("us")


def _make_typed_fields(dtype: pa.DataType, names: str) -> dict:
    return dict.fromkeys(names.split(), dtype)


def _entries(kind: str) -> pa.DataType:
    return pa.list_(pa.struct({"column_name": _TEXT, kind: _TEXT}))


_SCHEMAS = {
    "api_responses": _make_typed_fields(_ID, "response_id listing_id")
    | _make_typed_fields(_TEXT, "endpoint request_url body")
    | _make_typed_fields(pa.int32(), "page_no http_status")
    | {"requested_at": _TIME},
    "raw_people": _make_typed_fields(
        _TEXT, "url name height mass hair_color skin_color eye_color"
    )
    | _make_typed_fields(_TEXT, "birth_year gender homeworld")
    | _make_typed_fields(_TEXTS, "films species vehicles starships")
    | _make_typed_fields(_TEXT, "created edited"),
    "raw_planets": _make_typed_fields(
        _TEXT, "url name rotation_period orbital_period diameter climate"
    )
    | _make_typed_fields(_TEXT, "gravity terrain surface_water population")
    | _make_typed_fields(_TEXTS, "residents films")
    | _make_typed_fields(_TEXT, "created edited"),
    "linked_resources": _make_typed_fields(_TEXT, "url endpoint name"),
    "submissions": {"submission_id": _ID, "frame_columns": _entries("dtype")}
    | _make_typed_fields(_TEXT, "filename submitter")
    | _make_typed_fields(_TIME, "submitted_at received_at"),
    "submission_rows": _make_typed_fields(_ID, "submission_id row_no")
    | _make_typed_fields(_TEXT, "name lead_actor rating")
    | {"other_cells": _entries("cell")},
    "film_files": _make_typed_fields(_TEXT, "filename csv_text")
    | {"modified_at": _TIME},
    "field_rules": {"rule_id": _ID, "required": pa.bool_()}
    | _make_typed_fields(_TEXT, "table_name column_name value_type")
    | _make_typed_fields(pa.float64(), "min_value max_value"),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table. Fields that a row leaves out are null."""
    for name, fields in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def page(records: list, **envelope) -> str:
    """The body of a response."""
    return json.dumps({**envelope, "results": records})


def make_response(
    response_id: int, url: str, body: str | None, status: int | None = 200, **rest
) -> dict:
    """A logged response. The endpoint is the first part of the address."""
    return {
        "response_id": response_id,
        "listing_id": 1,
        "endpoint": url.partition("/")[0],
        "page_no": 1,
        "request_url": url,
        "requested_at": START_TIME + timedelta(minutes=response_id),
        "http_status": status,
        "body": body,
        **rest,
    }


def make_submission_tables(*lists: dict) -> dict[str, list[dict]]:
    """Both tables for some lists, each with a ``filename`` and ``rows``, sent an hour apart."""
    notices, rows = [], []
    for submission_id, entry in enumerate(lists, 1):
        sent = entry.get("submitted_at", START_TIME + timedelta(hours=submission_id))
        usual = {
            "submitted_at": sent,
            "received_at": sent,
            "frame_columns": FILM_COLUMNS,
        }
        notices.append({"submission_id": submission_id, **usual, **entry})
        for row_no, cells in enumerate(entry["rows"]):
            named = zip(
                ("name", "lead_actor", "rating", "other_cells"), cells, strict=False
            )
            rows.append(
                {"submission_id": submission_id, "row_no": row_no, **dict(named)}
            )
    return {"submissions": notices, "submission_rows": rows}


def make_csv_archive(texts: dict[str, str]) -> list[dict]:
    """The archive table for some files."""
    return [
        {"filename": n, "modified_at": START_TIME, "csv_text": text}
        for n, text in texts.items()
    ]


def failing(table: DataFrame) -> DataFrame:
    """The same table, except that computing its rows fails inside a task."""
    return table.where(F.assert_true(F.rand() < 0, "made to fail").isNull())


def crash_before_commit(table: str) -> AbstractContextManager:
    """Expect a run to stop when it has written its next change of a table, but not committed it."""
    return _crash_at_commit(table, committed=False)


def crash_after_commit(table: str) -> AbstractContextManager:
    """Expect a run to stop right after its next commit to a table."""
    return _crash_at_commit(table, committed=True)


@contextmanager
def _crash_at_commit(table: str, committed: bool) -> Iterator[None]:
    make_marker = Location.make_marker

    def stop(marker: Location) -> None:
        stops = marker.parent.path.endswith(f"/{table}/log")
        if committed or not stops:
            make_marker(marker)
        if stops:
            raise OSError("made to stop")

    with (
        patch.object(Location, "make_marker", stop),
        pytest.raises(Exception, match="made to stop"),
    ):
        yield


def read_stored_files(folder: str) -> dict[Path, bytes]:
    """The content of every file under a folder."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def get_physical_plan(table: DataFrame) -> str:
    """The physical plan, in its final form if the table has been collected."""
    return table._jdf.queryExecution().executedPlan().toString()
