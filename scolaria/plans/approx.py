"""Approximate statistics over the raw sheet lines.

Description lengths use a mergeable quantile summary, and people a mergeable
sketch of distinct values. Companies are counted exactly: one grouped count
reads the table once, as a sketch would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.functions.text import clean_text
from scolaria.operators.cleaning import match_keys_of_raw
from scolaria.sources.sheets import read_table


#: A sketch has 2 to this power of slots, for an error under 1 %. Up to a tenth as
#: many people it keeps the hashes themselves, so small groups are counted exactly.
SKETCH_BITS = 14


def approx_distinct_persons_of(rows: DataFrame) -> DataFrame:
    keyed = match_keys_of_raw(rows.select("row_id", "nom", "prenom", "date_naissance", "annee", "ecole"), keep=("row_id", "ecole"))
    keyed = keyed.select(
        F.col("key_annee").alias("annee"), clean_text(F.col("ecole")).alias("school"),
        F.xxhash64("key_nom", "key_prenom", "key_naissance").alias("_person"),
    )
    sketch = F.hll_sketch_agg("_person", SKETCH_BITS)
    return keyed.groupBy("annee", "school").agg(F.hll_sketch_estimate(sketch).alias("persons"))


def approx_distinct_persons_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct people per year and school, estimated from a sketch for each group."""
    return approx_distinct_persons_of(read_table(spark, tables_dir, "sheet_rows"))


def approx_description_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of description length per year (rank error ≤ 0.01%)."""
    rows = read_table(spark, tables_dir, "sheet_rows").select("row_id", "annee", "description_projet")
    from scolaria.functions.parsing import parse_integer
    from scolaria.operators.cleaning import parse_typed_cells

    rows = parse_typed_cells(rows, {"annee": parse_integer})
    lengths = rows.select("annee", F.length(clean_text(F.col("description_projet"))).alias("_len")).where(
        F.col("_len") > 0
    )
    q = F.percentile_approx("_len", [0.25, 0.5, 0.75, 0.99], 10000)
    g = lengths.groupBy("annee").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "annee", F.col("n").cast("long"),
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))],
    )


def approx_top_companies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most mentioned companies (employers and internship hosts together).

    Counts are exact: a grouped count with map-side combining is one shuffle
    of distinct names, and the top k is taken per partition before merging.
    """
    rows = read_table(spark, tables_dir, "sheet_rows").select("entreprise", "stage_entreprise")
    mentions = rows.select(
        F.explode(F.array(F.lower(clean_text("entreprise")), F.lower(clean_text("stage_entreprise")))).alias("company")
    ).where(F.length("company") > 0)
    counts = mentions.groupBy("company").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.orderBy(F.desc("mentions"), F.asc("company")).limit(k)
