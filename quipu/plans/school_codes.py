"""Schools that the census lists under several codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.links import linked_groups
from quipu.operators.similar_names import name_key, similar_names
from quipu.plans.schools import read_census
from quipu.sources.written import written_once

DISTRICT = ["dpto", "prov", "dist"]


def schools_with_several_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of schools that have more than one, such as one for each level: the school's lowest code and their number.

    Codes belong together when a district lists them under nearly equal names with the same digits in them, also by way of
    other codes.  Case, accents and punctuation don't matter.
    """
    listed = read_census(spark, tables_dir).select("cod_mod", "cen_edu", *DISTRICT).dropna(subset=DISTRICT)
    # Written before it is used, as Spark would otherwise make each key again wherever it is mentioned.
    keyed = written_once(listed.select("cod_mod", *DISTRICT, name_key("cen_edu").alias("name"))).where("name != ''")
    place = [*DISTRICT, "digits"]
    names = written_once(keyed.groupBy(*DISTRICT, "name").agg(
        F.min("cod_mod").alias("code"), F.max("cod_mod").alias("last_code")).withColumn(
        "digits", F.regexp_replace("name", r"\P{Nd}+", "")))
    same = keyed.join(names.where("code < last_code"), [*DISTRICT, "name"]).select(
        F.col("cod_mod").alias("u"), F.col("code").alias("v"))
    alike = similar_names(names, place, "code")
    schools = linked_groups(same.unionAll(alike).where("u != v"))
    counts = schools.groupBy(F.col("least").alias("school_code")).agg(F.count(F.lit(1)).alias("code_count"))
    return schools.join(counts, F.col("least") == F.col("school_code")).select(
        F.col("item").alias("cod_mod"), "school_code", "code_count")
