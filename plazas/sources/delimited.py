"""Delimited text files: the raw extracts as institutions deliver them.

Extracts come as Latin-1 text with a header line, separated by pipes,
semicolons or commas, with header names in any case and padded with blanks,
and with several spellings of "missing". ``read_delimited`` turns such a
file (or a folder of part files) into a DataFrame with normalised names,
missing-value tokens as NULL, and declared integer columns typed. Row widths
are checked once, by lines; each scan then parses only the columns it needs.
``write_delimited`` writes the outputs as UTF-8 text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from plazas.rules import RULES, Rules
from plazas.sources.tables import ORDINAL, input_files, with_file_rank

# Field values read as missing, the standard set of the common data tools.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The reader's own null marker, a character no extract contains: an empty
# field reads as NULL and a quoted empty field ("") as the empty string,
# which the missing-value tokens then handle like any other text.
_NULL_MARKER = "\u0000"

# Integer text: optional sign, digits, and an optional all-zero fraction
# (a column that once went through floating point writes '12.0').
INTEGER_PATTERN = r"^[+-]?\d+(\.0*)?$"


class DelimitedFileError(ValueError):
    """A delimited file cannot be read as requested."""


def _reader(spark: SparkSession, sep: str, encoding: str, header: bool, multiline: bool):
    return (spark.read.option("sep", sep).option("header", header)
            .option("encoding", encoding).option("quote", '"').option("escape", '"')
            .option("multiLine", multiline).option("mode", "PERMISSIVE")
            .option("nullValue", _NULL_MARKER))


def _first_rows(df: DataFrame, files: Sequence[str], n: int) -> list[Row]:
    """The first ``n`` rows in file order. Files are read one by one and only
    as far as needed, so the cost doesn't depend on their size."""
    rows: list[Row] = []
    for file in files:
        if len(rows) == n:
            break
        rows += df.where(F.col("_metadata.file_path") == file).limit(n - len(rows)).collect()
    return rows


def header_fields(spark: SparkSession, path: str, sep: str, rules: Rules = RULES) -> list[str]:
    """The header line's fields exactly as written. Only the start of the first
    file is read; every part file repeats the same header."""
    try:
        df = _reader(spark, sep, rules.input_encoding, False, True).csv(path)
    except AnalysisException as e:
        raise DelimitedFileError(f"cannot read {path}: {e}") from e
    row = _first_rows(df, input_files(df), 1)
    if not row:
        raise DelimitedFileError(f"{path} has no header line")
    return [v if v is not None else "" for v in row[0]]


def split_header(spark: SparkSession, path: str, rules: Rules = RULES,
                 single_column: bool = False) -> tuple[str, list[str]]:
    """The first of ``rules.separators`` that splits the header line into
    more than one field, and these. Raises ``DelimitedFileError`` naming the file
    when it cannot be read, or when none does and ``single_column`` is off."""
    for sep in rules.separators:
        fields = header_fields(spark, path, sep, rules)
        if len(fields) > 1:
            return sep, fields
    if single_column:
        return rules.separators[0], header_fields(spark, path, rules.separators[0], rules)
    raise DelimitedFileError(
        f"no separator among {', '.join(repr(s) for s in rules.separators)} splits the header of {path}")


def detect_separator(spark: SparkSession, path: str, rules: Rules = RULES) -> str:
    return split_header(spark, path, rules)[0]


@dataclass(frozen=True)
class Layout:
    """How a delimited file is written. ``multiline`` says whether some field
    holds a line break; ``rows`` are its data rows."""

    path: str
    sep: str
    header: tuple[str, ...]
    multiline: bool
    rows: int


def inspect_file(spark: SparkSession, path: str, rules: Rules = RULES, single_column: bool = False) -> Layout:
    """Find a file's layout, and fail if a row has more or fewer fields than
    the header.

    Scans that parse a few columns cannot see such rows, so all lines are
    checked here once. Most lines show their width without being parsed. Only if
    quotes leave a doubt is the file parsed whole; only if a field holds a line
    break must later scans give each file to one task."""
    sep, header = split_header(spark, path, rules, single_column)
    # Read as bytes and decoded here: the text source would take any line for UTF-8.
    line = F.decode(F.col("value").cast("binary"), rules.input_encoding)
    lines = (spark.read.text(path).select(line.alias("line"), F.col("_metadata.file_path").alias("file"))
             .where(F.col("line").rlike(r"[^\x00-\x20]")))
    number = lambda text, mark: F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))
    edge = re.escape(sep)
    bare = F.when(F.instr("line", '"') == 0, F.col("line")).otherwise(F.regexp_replace(
        F.replace("line", F.lit('""'), F.lit("")), f'(^|{edge})"[^"]*"(?={edge}|$)', "$1"))
    seen = lines.select(
        "file", "line", (number(F.col("line"), '"') % 2 == 1).alias("open"), bare.alias("bare")).select(
        "file", "line", "open", (F.instr("bare", '"') > 0).alias("unclear"),
        (number(F.col("bare"), sep) != len(header) - 1).alias("ragged"))
    # One header line per file, counted per file first.
    n, is_open, unclear, ragged = seen.groupBy("file").agg(
        (F.count("*") - 1).alias("n"), F.max("open").alias("open"), F.max("unclear").alias("unclear"),
        F.max(F.col("ragged") & ~F.col("unclear")).alias("ragged")).agg(
        F.sum("n"), F.max("open"), F.max("unclear"), F.max("ragged")).first()
    if is_open or unclear:
        whole = _reader(spark, sep, rules.input_encoding, True, is_open).option("mode", "FAILFAST").option(
            "columnPruning", False).csv(path)
        try:
            n = whole.count()
        except Exception as e:
            raise DelimitedFileError(f"{path} has a row that does not fit its header: {e}") from e
    elif ragged:
        # Looked up only now: carrying lines along would have them all sorted.
        shown = seen.where("ragged").agg(F.min("line")).first()[0]
        raise DelimitedFileError(f"{path} has a row without exactly {len(header)} fields: {shown[:200]}")
    return Layout(path, sep, tuple(header), bool(is_open), n)


def normalize_names(raw: Sequence[str], source: str = "file") -> list[str]:
    """Trim blanks and lower-case header names; two equal results fail."""
    names = [n.strip().lower() for n in raw]
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        if n in seen:
            raise DelimitedFileError(
                f"header names {raw[seen[n]]!r} and {raw[i]!r} of {source} both normalise to {n!r}")
        seen[n] = i
    return names


def null_tokens(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the field is exactly one of the missing-value tokens."""
    return F.when(~c.isin(list(tokens)), c)


def strict_integer(c: Column, column: str, source: str, missing: Iterable[str] = ()) -> Column:
    """Integer text to bigint; NULL and the ``missing`` tokens become NULL and any
    other text raises. Only text that is no integer is compared with the tokens,
    unless one of them looks like an integer itself."""
    missing = list(missing)
    if any(re.match(INTEGER_PATTERN, token) for token in missing):
        c = null_tokens(c, missing)
    return (F.when(c.rlike(INTEGER_PATTERN), F.substring_index(c, ".", 1).cast("long"))
            .when(null_tokens(c, missing).isNotNull(), F.raise_error(F.concat(
                F.lit(f"non-integer text in column {column} of {source}: "), c)).cast("long")))


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                   integers: Iterable[str] = (), rules: Rules = RULES, ordered: bool = False,
                   missing_tokens: Iterable[str] | None = NULL_TOKENS,
                   layout: Layout | None = None) -> DataFrame:
    """Read a delimited file whose separator is one of ``rules.separators``.

    Names are trimmed and lower-cased; ``columns`` (normalised names) keeps
    only those, in that order, and fails when one is missing; a file of a
    single column is read only when it is named. Only these columns are parsed.
    Fields equal to a missing-value token become NULL (pass
    ``missing_tokens=None`` to keep the raw text, where only fields left empty
    without quotes are NULL). ``integers`` are typed as bigint, failing on other
    text. With ``ordered`` the result carries ``_ord``, the stored position
    (file, split, line) of each row. A row with more or fewer fields than the
    header fails at once; ``layout`` is what ``inspect_file`` found, if the file
    was checked before.
    """
    layout = layout or inspect_file(spark, path, rules, single_column=columns is not None)
    names = normalize_names(layout.header, path)
    wanted = list(columns) if columns is not None else names
    missing = [c for c in wanted if c not in names]
    if missing:
        raise DelimitedFileError(f"{path} lacks column(s) {', '.join(missing)}; it has {', '.join(names)}")
    df = raw = (_reader(spark, layout.sep, rules.input_encoding, True, layout.multiline)
                .option("mode", "FAILFAST").schema(_text_schema(names)).csv(path))
    if ordered:
        # Position of the line: its file's rank, the start of its split, and
        # its place in the task that read the split (the id's low bits count
        # rows within the task, in file order).
        df = df.withColumns({"_split": F.col("_metadata.file_block_start"),
                             "_line": F.monotonically_increasing_id()})
        df = with_file_rank(spark, df, input_files(raw)).withColumn(ORDINAL, F.struct(
            F.col("_file_rank").alias("file"), F.col("_split").alias("split"),
            F.col("_line").alias("line"))).drop("_file_rank", "_split", "_line")
    ints, tokens = set(integers), list(missing_tokens or ())
    out = []
    for c in wanted:
        col = F.col(f"`{c}`")
        if c in ints:
            col = strict_integer(col, c, path, tokens)
        elif tokens:
            col = null_tokens(col, tokens)
        out.append(col.alias(c))
    if ordered:
        out.append(F.col(ORDINAL))
    return df.select(*out)


def preview(spark: SparkSession, path: str, n: int = 5, rules: Rules = RULES) -> DataFrame:
    """The first ``n`` data lines of a delimited file, in file order, as
    text under the normalised header, with a 1-based ``line`` number. Only the
    start of the file is read, whatever its size; empty fields are NULL."""
    sep, header = split_header(spark, path, rules)
    names = normalize_names(header, path)
    df = (_reader(spark, sep, rules.input_encoding, True, True).option("mode", "FAILFAST")
          .option("columnPruning", False).schema(_text_schema(names)).csv(path))
    rows = _first_rows(df, input_files(df), n)
    return spark.createDataFrame([(i, *(v or None for v in row)) for i, row in enumerate(rows, 1)],
                                 StructType([StructField("line", IntegerType()), *_text_schema(names)]))


def write_delimited(df: DataFrame, path: str, sep: str = RULES.output_separator,
                    single_file: bool = False, order: Sequence[Column] = ()) -> None:
    """Write ``df`` as UTF-8 text with a header line, overwriting ``path``.
    Blanks around values are kept; NULL is an empty field and the empty
    string a quoted empty field. Spark writes a folder of part files;
    ``single_file`` (for small outputs) writes one part. With ``order``, the
    part files, read by name, hold the rows in that order."""
    out = df.repartition(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order) if single_file else out.orderBy(*order)
    (out.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def written_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of text written by ``write_delimited``, as they are
    (``texto``), numbered from 1 (``linea``) over all part files by name; their
    header lines don't count.

    A line is numbered within the stretch of a file that one task reads; the
    stretches before it add their counts. No line is sorted or shuffled to one
    place."""
    raw = spark.read.text(path)
    lines = with_file_rank(spark, raw.withColumns({
        "_start": F.col("_metadata.file_block_start"), "_id": F.monotonically_increasing_id()}), input_files(raw))
    header = (F.col("_start") == 0).cast("long")
    earlier = Window.orderBy("_file_rank", "_start").rowsBetween(Window.unboundedPreceding, -1)
    stretches = lines.groupBy("_file_rank", "_start").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_size")).select(
        "_file_rank", "_start", (F.col("_first") + header).alias("_first"),
        F.coalesce(F.sum(F.col("_size") - header).over(earlier), F.lit(0)).alias("_before"))
    return (lines.join(stretches, ["_file_rank", "_start"]).where("_id >= _first")
            .select((F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("linea"), F.col("value").alias("texto")))


def read_written(spark: SparkSession, path: str, sep: str = RULES.output_separator) -> DataFrame:
    """Read back text written by ``write_delimited``, values unchanged
    (quoted line breaks included)."""
    return (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("nullValue", _NULL_MARKER).csv(path))
