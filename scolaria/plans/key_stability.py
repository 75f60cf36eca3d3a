"""Whether a rebuilt warehouse keeps its surrogate keys.

Rows of two builds are matched by what they say, not by their keys: a reference
counts as the attributes of the row that it points to. Those are condensed to a
digest for each member, employers first, then students, then what refers to
them, so each table is compared in one join on one column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.operators.keys import content_digest
from scolaria.plans.staging import load_staging_into
from scolaria.plans.warehouse import WarehouseBuild
from scolaria.schema import PRIMARY_KEYS, WAREHOUSE_TABLES
from scolaria.sources.sheets import read_table
from scolaria.storage import new_run_dir

#: References of each table and the tables that they point to.
REFERENCES = {
    "dimension_etudiant": {"id_employe": "dimension_employe"},
    "dimension_matiere": {"id_etudiant": "dimension_etudiant"},
    "fait_annee": {
        "id_etudiant": "dimension_etudiant", "id_ecole": "dimension_ecole", "id_projet": "dimension_projet",
        "id_stage": "dimension_info_stage", "id_matiere": "dimension_matiere",
    },
}


def members(build: WarehouseBuild) -> dict[str, DataFrame]:
    """(key, member) for each row of each table, ``member`` being a digest of its attributes."""
    # A subject list belongs to a student and year, which its own table leaves out.
    tables = {t: build.table("subject_lists" if t == "dimension_matiere" else t) for t in WAREHOUSE_TABLES}
    found: dict[str, DataFrame] = {}
    for name in sorted(WAREHOUSE_TABLES, key=lambda t: (len(REFERENCES.get(t, {})), t == "dimension_matiere")):
        rows, key = tables[name], PRIMARY_KEYS[name]
        for reference, target in REFERENCES.get(name, {}).items():
            named = found[target].select(F.col("key").alias(reference), F.col("member").alias(f"of_{reference}"))
            rows = rows.join(named, reference, "left").drop(reference)
        found[name] = rows.select(F.col(key).alias("key"), content_digest(*sorted(c for c in rows.columns if c != key)).alias("member"))
    return found


def compare_keys(first: WarehouseBuild, second: WarehouseBuild) -> DataFrame:
    """One row for each table: its rows in both builds, and matched rows with equal and other keys."""
    compared = []
    again = members(second)
    for name, rows in members(first).items():
        old, new = rows.select("member", F.col("key").alias("old")), again[name].select("member", F.col("key").alias("new"))
        compared.append(
            old.join(new, "member", "full").agg(
                F.lit(name).alias("table_name"),
                F.count("old").alias("row_count"),
                F.count("new").alias("rebuilt_rows"),
                F.count_if(F.col("old") == F.col("new")).alias("same_key"),
                F.count_if(F.col("old") != F.col("new")).alias("changed_key"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), compared)


def warehouse_key_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of two full builds from the same staged lines, which lie in another order
    and spread for the second."""
    root = new_run_dir(spark, "key_stability")
    staging = load_staging_into(spark, read_table(spark, tables_dir, "staged_records"), f"{root}/ods")
    moved = staging.repartition(7, F.xxhash64("line_no")).sortWithinPartitions(F.desc("line_no"))
    builds = [WarehouseBuild(spark, lines, f"{root}/{name}") for name, lines in (("first", staging), ("second", moved))]
    for build in builds:
        build.tables()
    return compare_keys(*builds)
