"""Row-level cleaning operators: apply cleaners per column, repair periods,
fill from fallbacks, and compute the person-year match key."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scolaria.functions.parsing import parse_boolean, parse_date, parse_integer
from scolaria.functions.text import clean_text, fold_accents, name_case, trim_white_space
from scolaria.schema import DATE_COLUMNS, NAME_COLUMNS, TEXT_COLUMNS


def apply_column_rules(
    df: DataFrame, columns: Iterable[str], fn: Callable[[Column], Column]
) -> DataFrame:
    """Apply one cleaner to each listed text column that is present.

    The cells go through the cleaner as one array, so the plan holds it once. With
    a copy for each column, the code that Spark generates for a line gets too long
    for the JVM to compile.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    cells = df.withColumn("_cells", F.transform(F.array(*present), lambda cell: fn(cell)))
    return cells.withColumns({c: F.col("_cells")[i] for i, c in enumerate(present)}).drop("_cells")


def repair_interval(df: DataFrame, start: str, end: str) -> DataFrame:
    """Swap start and end where both exist and end < start; a lone date stays put."""
    swap = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) < F.col(start))
    return df.withColumns(
        {
            start: F.when(swap, F.col(end)).otherwise(F.col(start)),
            end: F.when(swap, F.col(start)).otherwise(F.col(end)),
        }
    )


def fill_from(*values: Column | str) -> Column:
    """First value that is neither null nor empty."""
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


PARSED_COLUMNS = {"annee": parse_integer, "publie": parse_boolean, **{c: parse_date for c in DATE_COLUMNS}}


def parse_typed_cells(df: DataFrame, parsers=None) -> DataFrame:
    """Read the year, flag and date cells.

    The cells are trimmed in one projection and parsed in the next: each
    parser refers to its input once per accepted form, and inside conditional
    branches Spark would repeat a shared trim for every reference.
    """
    parsers = {c: f for c, f in (parsers or PARSED_COLUMNS).items() if c in df.columns}
    out = df.withColumns({c: trim_white_space(F.col(c)) for c in parsers})
    dates = [c for c, f in parsers.items() if f is parse_date]
    out = apply_column_rules(out, dates, lambda cell: parse_date(cell, trimmed=True))
    return out.withColumns({c: f(F.col(c), trimmed=True) for c, f in parsers.items() if c not in dates})


def clean_cells(df: DataFrame) -> DataFrame:
    """Clean the raw text cells of sheet lines into typed values.

    Text cells: white space normalised; names: name case; annee: whole number;
    publie: three-valued flag; dates: mixed formats read as dates. Then the
    internship period is repaired and a blank internship company is filled
    from the employer. ``parsed_stage_debut`` (before the repair) and
    ``own_stage_entreprise`` (before the fill) are kept for diagnostics; the
    optimizer drops them when nothing reads them.
    """
    out = apply_column_rules(df, [c for c in TEXT_COLUMNS if c not in NAME_COLUMNS], clean_text)
    out = apply_column_rules(out, NAME_COLUMNS, name_case)
    out = parse_typed_cells(out)
    out = out.withColumns(
        {"parsed_stage_debut": F.col("stage_debut"), "own_stage_entreprise": F.col("stage_entreprise")}
    )
    out = repair_interval(out, "stage_debut", "stage_fin")
    return out.withColumn("stage_entreprise", fill_from("stage_entreprise", "entreprise"))


def match_key_columns(nom: Column, prenom: Column, naissance: Column, annee: Column) -> dict:
    """The four parts of the person-year key from cleaned values.

    Names are folded (accents and case ignored, null as ""); birth date and
    year stay typed and may be null. Grouping on the four columns treats nulls
    as equal, and separate columns cannot collide the way a joined text key can.
    """
    return {
        "key_nom": fold_accents(nom),
        "key_prenom": fold_accents(prenom),
        "key_naissance": naissance,
        "key_annee": annee,
    }


def match_keys_of_raw(rows: DataFrame, keep=("row_id",)) -> DataFrame:
    """Match-key parts computed from raw cells (names cased, date and year
    parsed), next to the ``keep`` columns (which may include the raw cells)."""
    named = rows.select(
        *keep,
        name_case(F.col("nom")).alias("_k_nom"),
        name_case(F.col("prenom")).alias("_k_prenom"),
        F.col("date_naissance").alias("_k_naissance"),
        F.col("annee").alias("_k_annee"),
    )
    parsed = parse_typed_cells(named, {"_k_naissance": parse_date, "_k_annee": parse_integer})
    keys = match_key_columns(F.col("_k_nom"), F.col("_k_prenom"), F.col("_k_naissance"), F.col("_k_annee"))
    return parsed.select(*keep, *[v.alias(k) for k, v in keys.items()])


def with_match_keys(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumns(
        match_key_columns(F.col("nom"), F.col("prenom"), F.col("date_naissance"), F.col("annee"))
    )
