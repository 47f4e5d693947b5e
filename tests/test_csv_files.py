"""Tests for CSV parsing, using Python's csv module as the reference."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.errors import NotStoredError, QuaysideError, UnsafeKeyError
from quayside.functions.csv_text import unquote
from quayside.operators.frames import create_literal_table
from quayside.plans.film_files import load_film_files, scan_csv_partition
from quayside.plans.films import FilmTable
from quayside.sources.csv_files import is_data_row, parse_csv_archive
from quayside.sources.csv_folder import CsvFolder
from quayside.storage.locations import Location
from quayside.streaming.drop_folder import stream_film_files
from tests.builders import make_csv_archive
from tests.comparison import assert_rows


def generate_random_csv(rng: random.Random, n_rows: int) -> str:
    """Generate random CSV text with quotes, commas and line breaks in its cells."""
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    for _ in range(n_rows):
        sizes = [rng.randrange(5) for _ in range(rng.randrange(4))]
        writer.writerow(["".join(rng.choices('aå ,"\\\r\n', k=size)) for size in sizes])
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def expected_records(files: dict[str, str]) -> list[tuple]:
    records = []
    for name, text in files.items():
        rows = [
            row
            for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), ""))
            if row
        ]
        records += [(name, rows[0], row_no, row) for row_no, row in enumerate(rows[1:])]
    return records


def values(records_df):
    cells = F.transform("cells", lambda cell: F.coalesce(unquote(cell), F.lit("")))
    return records_df.where(is_data_row()).select("filename", "header", "row_no", cells)


def write_folder(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_archive_parsing_matches_python_csv_module(spark):
    rng = random.Random(1)
    files = {f"file {n}": generate_random_csv(rng, n % 12) for n in range(300)}
    files["long cell"] = 'a,b\n"' + 'x"",\n' * 25_000 + '",y\n'
    files["large"] = "a,b\n" + f'"x\ny",{"z" * 1000}\n' * 1100
    archive_df = create_literal_table(
        spark, filename=list(files), csv_text=list(files.values())
    )
    assert_rows(values(parse_csv_archive(archive_df)), expected_records(files))


def test_large_files_are_read_in_blocks(spark, tmp_path, configure, either_group_size):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )
    rng = random.Random(2)
    files = {
        name: generate_random_csv(rng, 30)
        for name in ("a+b %41.csv", "år.csv", "[new]*")
    }
    files |= {
        "small": "a\n1\n",
        "empty": "",
        "blank": "\n" * 50,
        "open end": "a\n" * 30 + "b",
    }
    folder = CsvFolder(spark, write_folder(tmp_path / "files", files), split_above=20)
    records_df = folder.records()
    assert_rows(values(records_df), expected_records(files))
    assert_rows(
        records_df.where(~is_data_row()).select("filename"), [(name,) for name in files]
    )


def test_split_and_whole_file_reads_match_on_malformed_quoting(
    spark, tmp_path, configure, either_group_size
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 400, "spark.sql.files.openCostInBytes": 0}
    )
    # The malformed files are synthetic test data.
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ',"', "a", "\n", "\n", "\r\n", "\r"]
    files = {
        f"random {n}": "a,b\n" + "".join(rng.choices(tokens, k=40)) for n in range(28)
    }
    files["cut line end"] = "a,b\r\nn,1\r"
    files["stray"] = 'a,b\n12" single,y\n' + "n,1\n" * 300
    files["unclosed"] = 'a,b\n"closed\n",1\n"open,y\n\n' + 'n,""\n' * 300
    path = write_folder(tmp_path / "files", files)
    unsplit_rows = CsvFolder(spark, path).records().collect()
    assert_rows(CsvFolder(spark, path, split_above=1).records(), unsplit_rows)
    assert (
        sum(row.filename in ("stray", "unclosed") for row in unsplit_rows) == 302 + 303
    )


@pytest.mark.parametrize("job", [load_film_files, stream_film_files])
def test_long_and_non_ascii_filenames_are_preserved_as_keys(spark, make_data, job):
    names = ["映画" * 15 + ": 2024.csv", "k" * 300]
    files = make_csv_archive(dict.fromkeys(names, "name,lead_actor,rating\nn,a,1\n"))
    assert_rows(
        job(spark, make_data(film_files=files)), [(name, "n", "a", 1) for name in names]
    )


def test_reloading_folder_does_not_duplicate_rows(spark, tmp_path, empty_dir, root):
    files = {
        "best.csv": ",name,lead_actor,rating\n0,Druk,Mads Mikkelsen,10\n1,NA,?,?\n",
        "empty.csv": "",
        ".being uploaded": "name\nhalf",
    }
    folder = write_folder(tmp_path / "files", files)
    load_film_files(spark, empty_dir, root=root, folder=folder)
    loaded_df = load_film_files(
        spark, empty_dir, root=root, folder=folder, placeholders=["?"]
    )
    assert_rows(
        loaded_df,
        [("best.csv", "Druk", "Mads Mikkelsen", 10), ("best.csv", "NA", None, None)],
    )
    counts_df = FilmTable(spark, root).row_counts().select("partition_key", "n_rows")
    assert_rows(counts_df, [("best.csv", 2), ("empty.csv", 0)])


def test_non_ascii_filename_is_not_silently_skipped_in_ascii_locale(
    spark, tmp_path, make_data, monkeypatch
):
    monkeypatch.setattr(Location, "ascii_names_only", True)
    files = {"år.csv": "name\nn\n"}
    input_dir = make_data(film_files=make_csv_archive(files))
    assert_rows(load_film_files(spark, input_dir), [("år.csv", "n", None, None)])
    with pytest.raises(QuaysideError, match="UTF-8 locale"):
        load_film_files(
            spark, input_dir, folder=write_folder(tmp_path / "files", files)
        )


def test_disproportionately_large_file_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    files = {"small": "a\n1\n", "{heavy}": "a,b\n" + f'"x\ny",{"z" * 1000}\n' * 1100}
    records_df = CsvFolder(spark, write_folder(tmp_path / "files", files)).records()
    assert_rows(values(records_df), expected_records(files))
    partition_ids_df = (
        records_df.where("filename = '{heavy}'")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() > 1


def test_partition_scan_reads_only_the_requested_file(
    spark, tmp_path, make_data, caplog
):
    files = {
        "a.csv": ",name\n7,first\n3,second\n",
        "b.csv": "name\nother\n",
        "empty": "",
    }
    input_dir = make_data(film_files=make_csv_archive(files))
    folder = write_folder(tmp_path / "files", files)
    for source in (None, folder):
        partition_df = scan_csv_partition(spark, input_dir, key="a.csv", folder=source)
        assert_rows(
            partition_df.select("row_no", "name"), [(0, "first"), (1, "second")]
        )
        assert scan_csv_partition(
            spark, input_dir, key="empty", folder=source
        ).isEmpty()
        with pytest.raises(UnsafeKeyError):
            scan_csv_partition(spark, input_dir, key="../a.csv", folder=source)
        with pytest.raises(NotStoredError):
            scan_csv_partition(
                spark, input_dir, key="c.csv", folder=source, strict=True
            )
    assert [Path(file).name for file in partition_df.inputFiles()] == ["a.csv"]
    assert scan_csv_partition(spark, input_dir, key="c.csv").isEmpty()
    assert "no file under the key 'c.csv'" in caplog.text
