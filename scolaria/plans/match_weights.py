"""Agreement weights of each column for deciding whether two raw lines are the
same person (Fellegi-Sunter m and u probabilities), from unlabeled lines.

* u: the chance that two distinct lines agree on the column, over all pairs
  of lines where both values are present.
* m: the same chance over pairs of lines that very likely describe the same
  person: lines sharing the other identity parts (folded surname, folded
  given name, birth date and year, minus the column itself when it is one of
  them).

No pair is ever formed: for a group of n lines whose values occur c_v times,
the agreeing pairs number sum c_v(c_v - 1)/2 and all pairs n(n - 1)/2, so both
rates come from grouped counts (two aggregations per column, all with a
map-side phase, so a group holding a third of all lines costs nothing extra).
The weights are log2(m/u) for agreement and log2((1-m)/(1-u)) for disagreement.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.functions.text import clean_text
from scolaria.operators.cleaning import match_keys_of_raw
from scolaria.plans.profiles import unpivot
from scolaria.schema import RECORD_COLUMNS
from scolaria.sources.sheets import read_table

IDENTITY = ("key_nom", "key_prenom", "key_naissance", "key_annee")
# The identity part each name or date column is compared through.
OWN_KEY = {"nom": "key_nom", "prenom": "key_prenom", "date_naissance": "key_naissance", "annee": "key_annee"}


def _present(key: str):
    """A block part is usable when the name is not empty or the value not null."""
    return (F.col(key) != "") if key in ("key_nom", "key_prenom") else F.col(key).isNotNull()


def _pairs(c: str):
    return F.col(c).cast("double") * (F.col(c) - 1) / 2


def agreement_rates(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    """(column_name, agreeing pairs, all pairs) over pairs inside each group."""
    per_value = cells.groupBy("column_name", *group_cols, "value").agg(F.count(F.lit(1)).alias("_c"))
    per_group = per_value.groupBy("column_name", *group_cols).agg(
        F.sum(_pairs("_c")).alias("_agree"), F.sum("_c").alias("_n")
    )
    return per_group.groupBy("column_name").agg(
        F.sum("_agree").alias("agree"), F.sum(_pairs("_n")).alias("pairs")
    )


def match_weights_of(rows: DataFrame) -> DataFrame:
    lines = match_keys_of_raw(rows.select("row_id", *RECORD_COLUMNS), keep=("row_id", *RECORD_COLUMNS))
    # Values compared after white space and case are normalised; empty means absent.
    cells = unpivot(lines, RECORD_COLUMNS, keep=IDENTITY).withColumn(
        "value", F.nullif(F.lower(clean_text(F.col("value"))), F.lit(""))
    ).where(F.col("value").isNotNull())
    u = agreement_rates(cells.withColumn("_all", F.lit(0)), ["_all"]).select(
        "column_name", (F.col("agree") / F.col("pairs")).alias("u")
    )
    # One aggregation for all columns: each cell's block is the identity parts
    # other than the column's own, which is masked out.
    parts, known = [], []
    for k in IDENTITY:
        own = F.col("column_name").isin(*[c for c, kk in OWN_KEY.items() if kk == k])
        parts.append(F.when(own, F.lit(None)).otherwise(F.col(k)).alias(k))
        known.append(own | _present(k))
    blocked = cells.where(reduce(lambda a, b: a & b, known)).withColumn("_block", F.struct(*parts))
    m = agreement_rates(blocked, ["_block"]).select("column_name", (F.col("agree") / F.col("pairs")).alias("m"))
    return m.join(u, "column_name").select(
        "column_name", "m", "u",
        F.log2(F.col("m") / F.col("u")).alias("agree_weight"),
        F.log2((1 - F.col("m")) / (1 - F.col("u"))).alias("disagree_weight"),
    )


def match_weight_estimation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """m, u and agreement weights of each raw cell column."""
    return match_weights_of(read_table(spark, tables_dir, "sheet_rows"))
