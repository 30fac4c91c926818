"""Fit delimited text to a target table's schema and set bad rows aside.

The target's column catalog (name, ordinal, server type, width, nullability,
default) drives everything: a line is split by position, each field is
converted to the target type, text widths are checked, NULLs take the target's
default, and each line gets at most one reason why it cannot load:

* ``malformed``: wrong field count or an unbalanced quote;
* ``conversion``: a field that does not convert, or a required column that is
  empty after defaults;
* ``truncation``: text longer than the column allows (unless truncation is
  allowed, in which case it is cut).

Every step is a built-in column expression, so parsing is one narrow stage
with no shuffle and no Python on the executors.  The only driver-side read is
the target's column catalog, which is schema metadata (one row per column).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.requests import normalize_guid

GUID_RE = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
INTEGER_RE = r"^[+-]?\d+$"
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
FLOAT_EXP_RE = r"^[+-]?\d+(\.\d*)?[eE][+-]?\d+$"
DATETIME_RE = r"^(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}))?$"

TEXT_TYPES = {"char", "varchar", "nchar", "nvarchar", "text", "ntext", "xml", "sql_variant"}
WIDE_TEXT_TYPES = {"nchar", "nvarchar"}


@dataclass(frozen=True)
class TargetColumn:
    """One column of a target table, as its catalog describes it."""

    name: str
    ordinal: int
    data_type: str
    max_length: int | None = None
    precision: int = 0
    scale: int = 0
    nullable: bool = True
    identity: bool = False
    default: str | None = None

    @property
    def width(self) -> int | None:
        """Maximum text width in characters; None when unbounded or not text."""
        t = self.data_type.lower()
        if t not in TEXT_TYPES or self.max_length is None or self.max_length < 0:
            return None
        return self.max_length // 2 if t in WIDE_TEXT_TYPES else self.max_length

    @property
    def spark_type(self) -> str:
        t = self.data_type.lower()
        if t in ("int",):
            return "int"
        if t == "bigint":
            return "bigint"
        if t in ("smallint", "tinyint"):
            return "smallint"
        if t == "bit":
            return "boolean"
        if t in ("decimal", "numeric"):
            return f"decimal({self.precision},{self.scale})"
        if t == "money":
            return "decimal(19,4)"
        if t == "smallmoney":
            return "decimal(10,4)"
        if t == "float":
            return "double"
        if t == "real":
            return "float"
        if t in ("datetime", "smalldatetime", "datetime2", "date"):
            return "timestamp_ntz"
        if t in ("binary", "varbinary", "image", "timestamp"):
            return "binary"
        return "string"


def snake_case(name: str) -> str:
    """``CostCentreID`` -> ``cost_centre_id``; ``RowGuid`` -> ``row_guid``."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.replace(" ", "_").lower()


def target_schema(target_columns: DataFrame, table: str) -> list[TargetColumn]:
    """The column catalog of ``table``, one entry per column, in ordinal order.

    Catalog rows that repeat a (table, column) pair are copies and count once.
    """
    rows = (target_columns.where(F.col("table_name") == table)
            .dropDuplicates(["table_name", "column_name"])
            .orderBy("ordinal").collect())
    if not rows:
        raise ValueError(f"target {table} has no columns")
    return [TargetColumn(r["column_name"], int(r["ordinal"]), r["data_type"], r["max_length"],
                         int(r["precision"] or 0), int(r["scale"] or 0), bool(r["is_nullable"]),
                         bool(r["is_identity"]), r["default_expr"]) for r in rows]


# ---------------------------------------------------------------- line splitting

def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith("\ufeff"), line.substr(F.lit(2), F.length(line))).otherwise(
        line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(
        no_bom)


# Marks field boundaries while splitting.  Text that holds the mark itself, or the
# escape character, is escaped first and restored in the fields.
FIELD_MARK = "\ue000"
ESCAPE = "\ue001"
ESCAPED = [(ESCAPE, ESCAPE + "\ue003"), (FIELD_MARK, ESCAPE + "\ue002")]


def split_outside_quotes(line: Column, delimiter: str) -> Column:
    """Split on ``delimiter`` where it is not inside double quotes; keeps empty fields.

    Linear in the line length: the line is cut at its quote characters, the
    delimiter is replaced by a mark only in the segments outside quotes (the
    even ones), and the rejoined line is split at the marks.
    """
    escaped = line
    for text, code in ESCAPED:
        escaped = F.replace(escaped, F.lit(text), F.lit(code))
    segments = F.split(escaped, '"', -1)
    marked = F.transform(segments, lambda seg, i: F.when(
        i % 2 == 0, F.replace(seg, F.lit(delimiter), F.lit(FIELD_MARK))).otherwise(seg))

    def restored(field_text: Column) -> Column:
        for text, code in reversed(ESCAPED):
            field_text = F.replace(field_text, F.lit(code), F.lit(text))
        return field_text

    return F.transform(F.split(F.array_join(marked, '"'), FIELD_MARK, -1), restored)


def unquote(field_value: Column) -> Column:
    """Remove enclosing double quotes and turn a doubled quote into one."""
    enclosed = (field_value.startswith('"') & field_value.endswith('"')
                & (F.length(field_value) >= 2))
    inner = field_value.substr(F.lit(2), F.length(field_value) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field_value)


def quotes_balanced(line: Column) -> Column:
    count = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return (count % 2) == 0


# ---------------------------------------------------------------- conversion

def convert(raw: Column, col: TargetColumn) -> Column:
    """Text to the column's type; NULL when the text does not convert.

    Numbers, booleans, dates and GUIDs ignore surrounding spaces; text keeps
    them.  ``raw`` is already NULL for an empty field.
    """
    t = col.data_type.lower()
    s = F.trim(raw)
    if t in ("int", "bigint", "smallint"):
        return F.when(s.rlike(INTEGER_RE), s.try_cast(col.spark_type))
    if t == "tinyint":
        v = F.when(s.rlike(INTEGER_RE), s.try_cast("smallint"))
        return F.when(v.between(0, 255), v)
    if t == "bit":
        low = F.lower(s)
        return F.when(low.isin("1", "true"), F.lit(True)).when(low.isin("0", "false"),
                                                                F.lit(False))
    if t in ("decimal", "numeric", "money", "smallmoney"):
        return F.when(s.rlike(DECIMAL_RE), s.try_cast(col.spark_type))
    if t in ("float", "real"):
        return F.when(s.rlike(DECIMAL_RE + "|" + FLOAT_EXP_RE), s.try_cast(col.spark_type))
    if t in ("datetime", "smalldatetime", "datetime2", "date"):
        return parse_datetime(s)
    if t == "uniqueidentifier":
        g = normalize_guid(s)
        return F.when(g.rlike(GUID_RE), g)
    if t in ("binary", "varbinary", "image", "timestamp"):
        return F.try_to_binary(s, F.lit("hex"))
    return raw


def parse_datetime(s: Column, require_time: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` to a zone-free time; NULL if invalid.

    With ``require_time`` only the full ``yyyy-MM-dd HH:mm:ss`` form is read.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(s, DATETIME_RE, i).try_cast("int")

    has_time = F.regexp_extract(s, DATETIME_RE, 4) != ""
    hh = F.when(has_time, part(5)).otherwise(F.lit(0))
    mi = F.when(has_time, part(6)).otherwise(F.lit(0))
    ss = F.when(has_time, part(7)).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), hh, mi, ss.cast("decimal(8,6)"))
    valid = s.rlike(DATETIME_RE) & has_time if require_time else s.rlike(DATETIME_RE)
    return F.when(valid, made)


def default_value(col: TargetColumn, load_time: Column) -> Column | None:
    """The target's default for a NULL, from its server default expression."""
    d = col.default
    if d is None:
        return None
    text = d.strip()
    while text.startswith("(") and text.endswith(")"):
        text = text[1:-1].strip()
    low = text.lower()
    if low in ("getdate()", "sysdatetime()", "current_timestamp", "getutcdate()"):
        return load_time.cast("timestamp_ntz")
    if low in ("newid()", "newsequentialid()"):
        return F.expr("uuid()")
    if text.startswith("N'") and text.endswith("'"):
        text = text[1:]
    if text.startswith("'") and text.endswith("'"):
        literal = text[1:-1].replace("''", "'")
        return convert(F.lit(literal), col) if col.spark_type != "string" else F.lit(literal)
    return convert(F.lit(text), col)


# ---------------------------------------------------------------- the whole line

# Escapes and named line ends accepted in file settings, with the text they stand for.
LINE_END_NAMES = {"{CR}{LF}": "\r\n", "{LF}": "\n", "{CR}": "\r"}


def resolve_delimiter(name: str) -> str:
    """A column delimiter from its setting.

    ``\\t`` and ``Tab {t}`` mean tab; a name ending in a braced character, such as
    ``Comma {,}`` or ``Vertical Bar {|}``, means that character; anything else is
    taken literally.
    """
    text = name.strip() if name.strip() else name
    if text in ("\\t", "\t") or text.lower() == "tab {t}":
        return "\t"
    m = re.fullmatch(r".*\{(.)\}", text)
    if m:
        return "\t" if m.group(1) == "t" else m.group(1)
    return name


def resolve_line_end(name: str) -> str:
    """A row delimiter from its setting: ``{CR}{LF}``, ``{LF}``, ``{CR}`` or literal text."""
    return LINE_END_NAMES.get(name.strip().upper(), name)


@dataclass
class FeedFormat:
    """How a family of delimited files is laid out.

    ``whole_records`` says that the lines are records cut from decoded files, which
    need no cleaning and may span several physical lines.
    """

    delimiter: str = ","
    header: bool = True
    allow_truncate: bool = False
    renames: Mapping[str, str] = field(default_factory=dict)
    whole_records: bool = False


def output_name(col: TargetColumn, fmt: FeedFormat) -> str:
    base = snake_case(col.name)
    return fmt.renames.get(base, base)


def parse_lines(lines: DataFrame, columns: Sequence[TargetColumn], fmt: FeedFormat,
                load_time: Column) -> DataFrame:
    """Parse raw lines into typed target columns plus ``reason`` and ``column_name``.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  Empty lines (after
    cleaning) and header lines are not data and are dropped here.  Columns that
    the target issues itself (identity) and the reserved ``FileName`` column
    take no field.  A NULL line stands for text that could not be read and is malformed.

    The work is laid out as successive projections (fields, raw text, typed
    values, defaults and error flags, reason) so each step refers to the
    previous one's columns instead of repeating its expressions.
    """
    cols = [c for c in columns if not c.identity and c.name.lower() != "filename"]
    keys = ["file_name", "line_no", "line"]
    text = F.col("line") if fmt.whole_records else clean_line(F.col("line"))
    cleaned = lines.select(*keys, text.alias("__clean"))
    data = cleaned.where(F.col("__clean").isNull() | (F.col("__clean") != ""))
    if fmt.header:
        data = data.where(F.col("line_no") != 1)
    data = data.select(*keys, "__clean",
                       split_outside_quotes(F.col("__clean"), fmt.delimiter).alias("__fields"))
    data = data.select(
        *keys,
        F.coalesce((F.size("__fields") != len(cols)) | ~quotes_balanced(F.col("__clean")),
                   F.lit(True)).alias("__malformed"),
        "__fields")

    raw_names = [f"__raw{i}" for i in range(len(cols))]
    val_names = [f"__val{i}" for i in range(len(cols))]
    out_names = [output_name(c, fmt) for c in cols]

    raws = data.select(*keys, "__malformed", *[
        F.when(unquote(F.get(F.col("__fields"), i)) != "",
               unquote(F.get(F.col("__fields"), i))).alias(n)
        for i, n in enumerate(raw_names)])
    typed = raws.select(*keys, "__malformed", *raw_names, *[
        convert(F.col(r), c).alias(v) for r, v, c in zip(raw_names, val_names, cols)])

    finals, conv_err, trunc_err = [], [], []
    for r, v_name, c in zip(raw_names, val_names, cols):
        v = F.col(v_name)
        failed = F.col(r).isNotNull() & v.isNull()
        too_long = F.lit(False)
        if c.width is not None and c.spark_type == "string":
            too_long = F.coalesce(F.length(v) > c.width, F.lit(False))
            if fmt.allow_truncate:
                v = F.when(too_long, v.substr(1, c.width)).otherwise(v)
                too_long = F.lit(False)
        d = default_value(c, load_time)
        if d is not None:
            v = F.when(failed, v).otherwise(F.coalesce(v, d))
        finals.append(v.cast(c.spark_type).alias(v_name))
        conv_err.append((failed, c))
        trunc_err.append((too_long, c))
    flagged = typed.select(
        *keys, "__malformed", *finals,
        *[f.alias(f"__conv{i}") for i, (f, _) in enumerate(conv_err)],
        *[f.alias(f"__trunc{i}") for i, (f, _) in enumerate(trunc_err)])

    conv = []
    for i, c in enumerate(cols):
        missing = F.col(val_names[i]).isNull() if not c.nullable else F.lit(False)
        conv.append(F.when(F.col(f"__conv{i}") | missing, F.lit(c.name)))
    trunc = [F.when(F.col(f"__trunc{i}"), F.lit(c.name)) for i, c in enumerate(cols)]
    first_conv = F.try_element_at(F.array_compact(F.array(*conv)), F.lit(1))
    first_trunc = F.try_element_at(F.array_compact(F.array(*trunc)), F.lit(1))
    reasons = flagged.select(
        *keys, *val_names,
        F.col("__malformed"), first_conv.alias("__first_conv"),
        first_trunc.alias("__first_trunc"))
    reason = (F.when(F.col("__malformed"), F.lit("malformed"))
              .when(F.col("__first_conv").isNotNull(), F.lit("conversion"))
              .when(F.col("__first_trunc").isNotNull(), F.lit("truncation")))
    column = (F.when(F.col("__malformed"), F.lit(None).cast("string"))
              .when(F.col("__first_conv").isNotNull(), F.col("__first_conv"))
              .otherwise(F.col("__first_trunc")))
    return reasons.select(
        "file_name", "line_no", F.col("line").alias("raw_line"),
        *[F.col(v).alias(o) for v, o in zip(val_names, out_names)],
        reason.alias("reason"), column.alias("column_name"),
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("raw_line", "reason", "column_name")


def bad_rows(parsed: DataFrame, target_table: str) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.lit(target_table).alias("target_table"), "raw_line", "reason",
        "column_name")


@dataclass(frozen=True)
class ColumnMapping:
    """One explicit mapping: source column to target column with a type and width."""

    source: str
    target: str
    spark_type: str | None = None
    max_length: int | None = None
    allow_truncate: bool = False


def apply_mapping(rows: DataFrame, mappings: Sequence[ColumnMapping],
                  keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Rename, retype and width-check columns; returns (mapped rows, set-aside rows).

    A value that does not fit its new type (decimals round half up; overflow
    does not fit) sets the row aside with reason ``conversion``; text longer
    than its width is cut when truncation is allowed and otherwise sets the row
    aside with reason ``truncation``.  The set-aside rows keep ``keep`` columns
    and name the first failing target column.
    """
    keep = list(keep)
    values, conv, trunc = [], [], []
    for m in mappings:
        v = F.col(m.source)
        if m.spark_type:
            cast = v.try_cast(m.spark_type)
            conv.append(F.when(v.isNotNull() & cast.isNull(), F.lit(m.target)))
            v = cast
        if m.max_length is not None:
            too_long = F.coalesce(F.length(v) > m.max_length, F.lit(False))
            if m.allow_truncate:
                v = F.when(too_long, v.substr(1, m.max_length)).otherwise(v)
            else:
                trunc.append(F.when(too_long, F.lit(m.target)))
        values.append(v.alias(m.target))
    first_conv = F.try_element_at(F.array_compact(F.array(*conv, F.lit(None).cast("string"))),
                                  F.lit(1))
    first_trunc = F.try_element_at(F.array_compact(F.array(*trunc, F.lit(None).cast("string"))),
                                   F.lit(1))
    reason = (F.when(first_conv.isNotNull(), F.lit("conversion"))
              .when(first_trunc.isNotNull(), F.lit("truncation")))
    column = F.coalesce(first_conv, first_trunc)
    tagged = rows.select(*keep, *values, reason.alias("reason"), column.alias("column_name"))
    mapped = tagged.where(F.col("reason").isNull()).drop("reason", "column_name")
    aside = tagged.where(F.col("reason").isNotNull()).select(*keep, "reason", "column_name")
    return mapped, aside
