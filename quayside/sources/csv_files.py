"""Parse many CSV files at once, each with its own header.

Files are parsed into a records DataFrame: ``filename``, ``header``, a zero-based ``row_no`` and the
raw ``cells``. Each file also has a header row with ``row_no`` -1, so empty files are represented.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.functions.columns import column, get_value_by_name
from quayside.functions.csv_text import (
    can_close_quotes,
    ends_in_quotes,
    first_record,
    split_cells,
    split_records,
    unquote,
)
from quayside.operators.cleaning import nullify_placeholders
from quayside.operators.contracts import Contract, Field
from quayside.operators.frames import ensure_min_partitions
from quayside.operators.joins import join_skewed
from quayside.operators.ordered import OrderedGroups
from quayside.storage.scratch import materialize

HEADER_ROW = -1
LARGE_FILE_BYTES = 2**20


def parse_csv_files(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Parse whole files held in a text column into records, preserving the other columns."""
    return _parse_cells(_lines(files, text_col))


def parse_large_csv_files(files: DataFrame) -> DataFrame:
    """Like ``parse_csv_files``, but repartition the lines before parsing their cells."""
    return _parse_cells(_lines(files, "csv_text").repartition("filename", "row_no"))


def parse_csv_archive(archive: DataFrame) -> DataFrame:
    """Parse a table of ``filename`` and ``csv_text`` into records, handling skewed file sizes."""
    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    small_file_records = parse_csv_files(
        ensure_min_partitions(archive.where(~is_large))
    )
    return small_file_records.unionByName(
        parse_large_csv_files(archive.where(is_large))
    )


def is_data_row() -> Column:
    """Return true for data rows and false for the header row."""
    return F.col("row_no") != HEADER_ROW


def cell_value(name: Column | str) -> Column:
    """Return the value in the first column with this name. Empty quotes give an empty string."""
    return unquote(get_value_by_name(F.col("header"), F.col("cells"), name))


def empty_to_null(value: Column) -> Column:
    """Nullify empty strings: in a hand-written file, an empty cell is missing, quoted or not."""
    return F.nullif(value, F.lit(""))


def trim_if_numeric(field: Field, value: Column) -> Column:
    """Trim the value unless its field is a string, where spaces are significant."""
    return value if field.dtype == "string" else F.trim(value)


def cast_to_contract(
    records: DataFrame, contract: Contract, placeholders: Sequence[str] = ()
) -> DataFrame:
    """Return ``filename``, ``row_no`` and the typed contract columns, with null if unparseable."""
    raw_df = records.where(is_data_row()).select(
        "filename", "row_no", *(cell_value(name).alias(name) for name in contract.names)
    )
    cleaned_df = nullify_placeholders(raw_df, ["", *placeholders], exclude=["filename"])
    return cleaned_df.withColumns(
        {
            field.name: field.parse(trim_if_numeric(field, column(field.name)))
            for field in contract.fields
        }
    )


def to_submission_table(records: DataFrame, contract: Contract) -> DataFrame:
    """Convert one file's records to a submission table, keeping its named columns and row order.

    Cells keep their original text. A contract column is cast only if all its values parse;
    otherwise it stays a string and later fails type validation. Ragged rows and duplicate column
    names are rejected here, because storing them would lose cells.
    """
    values = {
        f.name: trim_if_numeric(f, empty_to_null(cell_value(f.name)))
        for f in contract.fields
    }
    pairs = zip(contract.fields, values.values(), strict=True)
    invalid_flags = [
        value.isNotNull() & field.parse(value).isNull() for field, value in pairs
    ]
    header, first_ragged_row, *invalid_counts = records.agg(
        F.first("header"),
        F.min(
            F.when(
                is_data_row() & (F.size("cells") != F.size("header")), F.col("row_no")
            )
        ),
        *(F.count_if(is_data_row() & is_invalid) for is_invalid in invalid_flags),
    ).first()
    names = [name for name in header if name]
    if first_ragged_row is not None:
        raise QuaysideError(
            f"Row {first_ragged_row} does not have the {len(header)} cells of the header"
        )
    if len({name.lower() for name in names}) < len(names):
        raise QuaysideError(
            f"Columns need names that differ in more than case, unlike {names}"
        )
    for field, invalid_count in zip(contract.fields, invalid_counts, strict=True):
        if not invalid_count:
            values[field.name] = field.parse(values[field.name])
    columns = [values.get(name, cell_value(name)).alias(name) for name in names]
    return records.where(is_data_row()).sort("row_no").select(columns)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse records from large files that were read line by line across input splits.

    ``lines`` has ``filename``, each ``line`` with its terminator, and its ``position`` in the file.
    Each line is evaluated both as the start of a record and as the continuation of a quoted cell.
    This shows whether it sets, toggles or preserves the quote state. The state before any line
    then follows from the last line that set it and the number of toggles since.
    """
    line = F.col("line")
    position = F.col("position")
    toggle_count = F.col("turns_before")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    lines = materialize(
        lines.withColumns(
            {
                "opens": ends_in_quotes(line, starts_in_quotes=False),
                "stays_open": ends_in_quotes(line, starts_in_quotes=True),
            }
        )
    )
    last_closing_pos = F.max(F.when(can_close_quotes(line), position)).alias(
        "last_closer"
    )
    closing_positions = materialize(lines.groupBy("filename").agg(last_closing_pos))
    # Add an empty header to each file so that files with only blank lines are not dropped.
    empty_headers = closing_positions.select(
        "filename", F.lit(0).alias("records_before")
    )
    in_quotes_before = (F.zeroifnull("settled") + toggle_count) % 2 == 1
    is_continuation = in_quotes_before & (position <= F.col("last_closer"))
    in_quotes_after = F.when(in_quotes_before, stays_open).otherwise(opens)
    ends_record = ~in_quotes_after | (position >= F.col("last_closer"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))["line"]
    records = materialize(
        OrderedGroups.of(
            join_skewed(lines, closing_positions, "filename"),
            ["filename"],
            ["position"],
        )
        .with_sum_before("turns_before", (opens & ~stays_open).cast("int"))
        .with_last_before(
            "settled", F.when(opens == stays_open, opens.cast("int") + toggle_count)
        )
        .where(is_continuation | ~line.isin("\n", "\r\n"))
        .with_sum_before("records_before", ends_record.cast("int"))
        .table()
        .unionByName(empty_headers, allowMissingColumns=True)
        .groupBy("filename", (F.col("records_before") + HEADER_ROW).alias("row_no"))
        .agg(
            empty_to_null(
                F.regexp_replace(F.array_join(sorted_lines, ""), r"\r?\n\z", "")
            ).alias("line")
        )
    )
    headers = records.where(~is_data_row()).select(
        "filename", _header(line).alias("header")
    )
    return _parse_cells(join_skewed(records, materialize(headers), "filename"))


def _lines(files: DataFrame, text_col: str) -> DataFrame:
    passthrough_cols = [name for name in files.columns if name != text_col]
    return (
        files.withColumn("header", _header(first_record(F.col(text_col))))
        .select(
            *passthrough_cols,
            "header",
            F.posexplode_outer(split_records(F.col(text_col))).alias("at", "line"),
        )
        .withColumn("row_no", (F.zeroifnull("at") + HEADER_ROW).cast("bigint"))
        .drop("at")
    )


def _parse_cells(lines: DataFrame) -> DataFrame:
    return lines.withColumn("cells", split_cells(F.col("line"))).drop("line")


def _header(line: Column) -> Column:
    names = F.transform(
        split_cells(line), lambda cell: F.coalesce(unquote(cell), F.lit(""))
    )
    return F.coalesce(names, F.array())
