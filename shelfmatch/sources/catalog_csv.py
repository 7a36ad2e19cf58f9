"""Read and validate catalog CSV files with a header row.

Files are scanned line by line and each line goes through Spark's CSV parser. Unlike the built-in CSV
reader, this detects malformed quoting and keeps the raw text of every rejected record. A quote inside
an unquoted field is treated as a literal character.
"""

import csv
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.sql import column, extend, is_finite, text
from shelfmatch.operators.catalog import remaining_columns
from shelfmatch.operators.staging import stage
from shelfmatch.sources import files

# The strings that pandas treats as missing values by default.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

RECORD_NO = "record_no"
IS_MALFORMED = "status IN ('bad_shape', 'bad_number')"

_HEADER_CANDIDATE = "_like_header"
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_NUMBER_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}


def read_records(
    spark: SparkSession,
    paths: files.Paths,
    schema: Mapping[str, str] | None = None,
    line_sep: str | None = None,
    multi_line: bool = False,
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files into ``record_no``, ``csv_text``, ``status`` and one typed column per field.

    ``schema`` maps every header name to string, int, bigint or double. If omitted, the types are
    inferred in an extra pass. If the header starts with ``record_no``, that field orders the
    records; otherwise their position in the files is used.

    The files are scanned once and the result is staged. Columns in ``drop_cols`` are validated but
    excluded from the output.

    With ``multi_line``, a quoted field may contain line breaks. Each file is then read by a single task, so
    large inputs should be split into many files, and an unclosed quote consumes the records after it.
    """
    lines = files.read_lines(spark, paths, "csv_text", line_sep)
    headers = Counter(files.read_first_lines(spark, lines.inputFiles(), line_sep))
    if len(headers) > 1:
        raise ValueError(
            f"The CSV files have different headers, such as {min(headers)!r} and {max(headers)!r}."
        )
    header = next(iter(headers), None) or ",".join([RECORD_NO, *(schema or ())])
    fields = next(csv.reader([header]))
    has_record_no = fields[0] == RECORD_NO
    col_names = fields[1:] if has_record_no else fields
    if multi_line:
        split_df = _read_multi_line_records(spark, paths, len(fields), line_sep)
        if has_record_no:
            split_df = extend(
                split_df,
                record_no="bigint(_fields[0])",
                _fields=f"slice(_fields, 2, {len(col_names)})",
            )
    else:
        split_df = _split(
            (_parse_numbered_records if has_record_no else _flag_header_candidates)(
                lines, header
            ),
            len(col_names),
        )
    if schema is None:
        schema = _infer_types(split_df, col_names)
    if sorted(col_names) != sorted(schema):
        raise ValueError(
            f"The CSV header names {col_names}, but the schema names {list(schema)}."
        )
    validated_df = _validate_records(
        split_df, {name: schema[name] for name in col_names}, drop_cols
    )
    return (
        stage(validated_df).df
        if multi_line or has_record_no
        else _drop_headers(validated_df, headers.total())
    )


def parse_records(
    records: DataFrame, schema: Mapping[str, str], drop_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the ``csv_text`` column into typed fields and validate each record.

    ``status`` is 'bad_shape' (malformed quoting or the wrong number of fields), 'bad_number',
    'incomplete' (a missing value) or 'complete'. All fields are null for the first two statuses.
    ``csv_text`` is set to null for complete records only.
    """
    return _validate_records(_split(records, len(schema)), schema, drop_cols)


def rejected_records(records: DataFrame, condition: str) -> DataFrame:
    return records.where(condition).selectExpr(
        RECORD_NO, "csv_text", "status AS reason"
    )


def _validate_records(
    split_df: DataFrame, schema: Mapping[str, str], drop_cols: Sequence[str]
) -> DataFrame:
    raw_fields = [f"_fields[{index}]" for index in range(len(schema))]
    cast_exprs = {
        f"_{index}": _cast_field(raw_fields[index], dtype)
        for index, dtype in enumerate(schema.values())
    }
    cast_failed = " OR ".join(
        f"({field} IS NOT NULL AND {value} IS NULL)"
        for field, value in zip(raw_fields, cast_exprs)
    )
    status = f"""CASE
        WHEN _fields IS NULL THEN 'bad_shape'
        WHEN {cast_failed} THEN 'bad_number'
        WHEN {" OR ".join(f"{field} IS NULL" for field in raw_fields)} THEN 'incomplete'
        ELSE 'complete'
    END"""
    validated_df = extend(extend(split_df, **cast_exprs), status=status)
    typed_cols = dict(zip(schema, cast_exprs))
    return validated_df.selectExpr(
        RECORD_NO,
        "if(status = 'complete', NULL, csv_text) AS csv_text",
        "status",
        *(
            f"if({IS_MALFORMED}, NULL, {typed_cols[name]}) AS {column(name)}"
            for name in remaining_columns(schema, drop_cols)
        ),
        *([_HEADER_CANDIDATE] if _HEADER_CANDIDATE in split_df.columns else []),
    )


def _flag_header_candidates(lines: DataFrame, header: str) -> DataFrame:
    """Convert each line to a record and flag those that may be a file's header row."""
    is_candidate = f"position.split = 0 AND csv_text = {text(header)}"
    return lines.selectExpr(
        f"position AS {RECORD_NO}", "csv_text", f"{is_candidate} AS {_HEADER_CANDIDATE}"
    )


def _drop_headers(validated_df: DataFrame, n_files: int) -> DataFrame:
    """Stage the records and drop each file's header row. Candidates are ranked only if a file has several."""
    staged = stage(validated_df, n_marked=f"count_if({_HEADER_CANDIDATE})")
    records = staged.df.where(f"NOT {_HEADER_CANDIDATE}")
    if staged.figures["n_marked"] > n_files:
        row_number = f"row_number() OVER (PARTITION BY {RECORD_NO}.file ORDER BY {RECORD_NO}.row)"
        records = records.union(
            extend(staged.df.where(_HEADER_CANDIDATE), _place=row_number)
            .where("_place > 1")
            .drop("_place")
        )
    return records.drop(_HEADER_CANDIDATE)


def _parse_numbered_records(lines: DataFrame, header: str) -> DataFrame:
    return lines.where(f"csv_text <> {text(header)}").selectExpr(
        f"bigint(substring_index(csv_text, ',', 1)) AS {RECORD_NO}",
        "substr(csv_text, instr(csv_text, ',') + 1) AS csv_text",
    )


def _read_multi_line_records(
    spark: SparkSession, paths: files.Paths, n_fields: int, line_sep: str | None
) -> DataFrame:
    """Parse records that may span lines. For well-formed records, ``csv_text`` is re-serialized from the fields."""
    fields = [f"f{index}" for index in range(n_fields)]
    reader = spark.read.options(
        header=True, multiLine=True, escape='"', columnNameOfCorruptRecord="broken"
    )
    parsed_df = reader.csv(
        files.as_list(paths),
        " string, ".join([*fields, "broken string"]),
        lineSep=line_sep,
    )
    csv_options = """map('escape', '"', 'ignoreLeadingWhiteSpace', 'false', 'ignoreTrailingWhiteSpace', 'false')"""
    return parsed_df.selectExpr(
        f"{files.POSITION} AS {RECORD_NO}",
        f"coalesce(broken, to_csv(struct({', '.join(fields)}), {csv_options})) AS csv_text",
        f"if(broken IS NULL, {_nullify_missing(fields)}, NULL) AS _fields",
    )


def _split(records: DataFrame, n_fields: int) -> DataFrame:
    """Add ``_fields``: the unquoted fields with nulls for missing values, or null for a malformed record."""
    pattern = text(rf"\A{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\z")
    schema = text(", ".join(f"f{index} string" for index in range(n_fields)))
    parsed_df = extend(
        records,
        _csv=f"""if(csv_text RLIKE {pattern}, from_csv(csv_text, {schema}, map('escape', '"')), NULL)""",
    )
    return extend(
        parsed_df,
        _fields=f"if(_csv IS NULL, NULL, {_nullify_missing(f'_csv.f{index}' for index in range(n_fields))})",
    )


def _nullify_missing(fields: Iterable[str]) -> str:
    """Build a SQL array of the fields, replacing missing-value tokens with null."""
    return f"transform(array({', '.join(fields)}), f -> if(f IN ({', '.join(map(text, MISSING_TOKENS))}), NULL, f))"


def _cast_field(field: str, dtype: str) -> str:
    """Build a SQL expression that casts the field to ``dtype``, yielding null for invalid values."""
    if dtype == "string":
        return field
    cast_expr = f"try_cast({field} AS {dtype})"
    is_numeric = f"{field} RLIKE {text(_NUMBER_PATTERNS[dtype])}"
    return (
        f"if({is_numeric} AND {is_finite(f'double({cast_expr})')}, {cast_expr}, NULL)"
    )


def _infer_types(split_df: DataFrame, col_names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits each column's non-null values, ignoring header rows."""

    def all_castable(index: int, dtype: str) -> str:
        return f"count(_fields[{index}]) = count({_cast_field(f'_fields[{index}]', dtype)})"

    type_exprs = (
        f"CASE WHEN {all_castable(index, 'bigint')} THEN 'bigint' WHEN {all_castable(index, 'double')} THEN 'double' ELSE 'string' END"
        for index in range(len(col_names))
    )
    data_df = split_df.where(
        f"NOT _fields <=> {_nullify_missing(map(text, col_names))}"
    )
    return dict(zip(col_names, data_df.selectExpr(*type_exprs).first()))
