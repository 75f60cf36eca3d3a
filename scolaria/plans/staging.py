"""Staging: clean export lines -> typed staging table.

Every value goes through the null-sentinel rule (trim; empty or NULL in any
case is null), publie through the strict True/False reader, dates strictly as
yyyy-MM-dd and annee strictly as digits. A value that does not cast fails the
whole load (``load_staging``) or sends its line to quarantine
(``staging_quarantine``). The table is replaced by publishing a new version,
so readers keep the previous contents if a load fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.functions import sql_expressions as q
from scolaria.functions.parsing import strict_boolean, strict_date, strict_integer
from scolaria.functions.text import null_sentinels
from scolaria.schema import CAST_CHECK_ORDER, RECORD_COLUMNS, STAGING_TYPES
from scolaria.sources.sheets import read_table
from scolaria.sources.tables import TableStore
from scolaria.storage import new_run_dir

STAGING_TABLE = "etudiants_clean"
QUARANTINE_TABLE = "etudiants_quarantine"


def check_input(lines: DataFrame, columns=RECORD_COLUMNS) -> None:
    """Fail on missing columns or when there is no data line."""
    missing = [c for c in columns if c not in lines.columns]
    if missing:
        raise ValueError(f"staging input lacks columns: {missing}")
    if lines.isEmpty():
        raise ValueError("staging input has no data lines")


def sentinel_nulls(lines: DataFrame, key: str = "line_no") -> DataFrame:
    """key and the 17 text columns with null sentinels turned into nulls."""
    return lines.select(key, *RECORD_COLUMNS).select(
        key, *[null_sentinels(c).alias(c) for c in RECORD_COLUMNS]
    )


def _typed(c: str) -> Column:
    kind = STAGING_TYPES.get(c)
    if kind == "date":
        return strict_date(F.col(c))
    if kind == "int":
        return strict_integer(F.col(c))
    if kind == "boolean":
        return strict_boolean(F.col(c))
    return F.col(c)


def cast_failure(c: str) -> Column:
    """True when a non-null value of ``c`` fails its strict cast."""
    return F.col(c).isNotNull() & _typed(c).isNull()


def typed_staging(lines: DataFrame, key: str = "line_no", fail: bool = True) -> DataFrame:
    """Typed staging rows keeping ``key``; with ``fail`` a value that does not
    cast raises an error inside the job instead of becoming null."""
    clean = sentinel_nulls(lines, key)
    cols = []
    for c in RECORD_COLUMNS:
        typed = _typed(c)
        if fail and c in CAST_CHECK_ORDER:
            typed = F.when(
                cast_failure(c),
                F.raise_error(F.concat(F.lit(f"staging: value of {c} does not cast: "), F.col(c))),
            ).otherwise(typed)
        cols.append(typed.alias(c))
    return clean.select(key, *cols)


def first_cast_failure(clean: DataFrame) -> Column:
    """Name of the first column whose value fails its cast, in check order."""
    out = None
    for c in CAST_CHECK_ORDER:
        out = F.when(cast_failure(c), F.lit(c)) if out is None else out.when(cast_failure(c), F.lit(c))
    return out


def load_staging_into(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Check, type and replace the staging table under ``root``; returns the
    published table (17 columns plus line_no)."""
    check_input(lines)
    store = TableStore(spark, root)
    version = store.new_version()
    staged = store.write(version, STAGING_TABLE, typed_staging(lines, fail=True))
    store.publish(version, [STAGING_TABLE])
    return staged


def load_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of all clean export lines, repeated lines kept."""
    root = new_run_dir(spark, "staging")
    staged = load_staging_into(spark, read_table(spark, tables_dir, "staged_records"), root)
    return staged.select(*RECORD_COLUMNS)


def quarantine_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, bad lines with their first failing column and value)."""
    clean = sentinel_nulls(lines).withColumn("_bad", first_cast_failure(sentinel_nulls(lines)))
    good = typed_staging(clean.where(F.col("_bad").isNull()).drop("_bad"), fail=False)
    value = reduce(
        lambda acc, c: acc.when(F.col("_bad") == c, F.col(c)),
        CAST_CHECK_ORDER[1:],
        F.when(F.col("_bad") == CAST_CHECK_ORDER[0], F.col(CAST_CHECK_ORDER[0])),
    )
    bad = clean.where(F.col("_bad").isNotNull()).select(
        "line_no", F.col("_bad").alias("column_name"), value.alias("value")
    )
    return good, bad


def staging_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load good lines into staging and set aside lines whose values do not cast."""
    lines = read_table(spark, tables_dir, "staged_records")
    check_input(lines)
    store = TableStore(spark, new_run_dir(spark, "staging"))
    version = store.new_version()
    good, bad = quarantine_split(lines)
    store.write(version, STAGING_TABLE, good)
    quarantined = store.write(version, QUARANTINE_TABLE, bad)
    store.publish(version, [STAGING_TABLE, QUARANTINE_TABLE])
    return quarantined


def null_sentinel_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean export lines with empty and NULL text made null."""
    return sentinel_nulls(read_table(spark, tables_dir, "staged_records"))


def strict_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """publie of clean export lines read as exactly True or False."""
    lines = read_table(spark, tables_dir, "staged_records").select("line_no", "publie")
    return lines.select("line_no", strict_boolean(F.col("publie")).alias("publie"))


# Reference SQL (DuckDB, with each table as a view under its name).
NULL_SENTINELS_SQL = "SELECT line_no, " + ", ".join(
    f"{q.null_sentinel(c)} AS {c}" for c in RECORD_COLUMNS
) + " FROM staged_records"

STRICT_BOOLEANS_SQL = f"SELECT line_no, {q.strict_boolean('publie')} AS publie FROM staged_records"


def _typed_sql(c: str) -> str:
    kind = STAGING_TYPES.get(c)
    if kind == "date":
        return q.strict_date(c)
    if kind == "int":
        return q.strict_integer(c)
    if kind == "boolean":
        return q.strict_boolean(c)
    return c


# Typed staging rows with their line number (all values cast in the given tables).
STAGING_LINES_SQL = (
    "SELECT line_no, " + ", ".join(f"{_typed_sql(c)} AS {c}" for c in RECORD_COLUMNS)
    + f" FROM ({NULL_SENTINELS_SQL})"
)

LOAD_STAGING_SQL = "SELECT " + ", ".join(RECORD_COLUMNS) + f" FROM ({STAGING_LINES_SQL})"

STAGING_QUARANTINE_SQL = (
    "SELECT line_no, column_name, value FROM (SELECT line_no, CASE "
    + " ".join(
        f"WHEN {c} IS NOT NULL AND {_typed_sql(c)} IS NULL THEN '{c}'" for c in CAST_CHECK_ORDER
    )
    + " END AS column_name, CASE "
    + " ".join(f"WHEN {c} IS NOT NULL AND {_typed_sql(c)} IS NULL THEN {c}" for c in CAST_CHECK_ORDER)
    + f" END AS value FROM ({NULL_SENTINELS_SQL})) WHERE column_name IS NOT NULL"
)
