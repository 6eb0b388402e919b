"""Sets of archived images that later processing takes together: one tile, satellite and sensing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.plans.runs import DONE
from granary.sources.tables import read_table

LEVEL_MARK = "_MSIL1C_"  # parts the satellite from the sensing time in a product's title


def scene_key(title: str = "title") -> dict:
    """The tile, satellite and sensing day in a product's title; each is null where the title lacks it."""
    mark = F.locate(LEVEL_MARK, F.col(title))
    digits = F.col(title).substr(mark + len(LEVEL_MARK), F.lit(8))
    day = F.when((mark > 0) & digits.rlike("^[0-9]{8}$"),
                 F.concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)).try_cast("date"))
    return {"tile": F.nullif(F.regexp_extract(title, "_T([0-9]{2}[A-Z]{3})_", 1), F.lit("")),
            "satellite": F.when(mark > 0, F.substring_index(title, LEVEL_MARK, 1)), "sensing_day": day}


def scene_sets(products: DataFrame, granule: DataFrame) -> DataFrame:
    """Per tile, satellite and sensing day: the known products, how many are archived, and where their files are.

    A set is ``complete`` once all its products are archived, at ``completed_at``, its last download. Products are named by
    their latest listing or, if never listed, by the ledger's greatest title. Listings and ledger rows meet in one
    aggregation by uuid, so repeated ones count once and neither table is joined. Rows without a uuid are left out.
    """
    stored = F.col("download_status").isin(*DONE)
    listed = products.select("uuid", F.struct("listed_at", "title").alias("listing"))
    kept = granule.select("uuid", F.col("title").alias("own_title"), F.coalesce(stored, F.lit(False)).alias("stored"),
                          F.when(stored, F.col("downloaded_at")).alias("downloaded_at"), F.when(stored, F.col("s3_location")).alias("location"))
    each = (listed.unionByName(kept, allowMissingColumns=True).filter("uuid IS NOT NULL").groupBy("uuid")
            .agg(F.max("listing").alias("listing"), F.max("own_title").alias("own_title"), F.coalesce(F.bool_or("stored"), F.lit(False)).alias("stored"),
                 F.max("downloaded_at").alias("downloaded_at"), F.collect_set("location").alias("locations")))
    named = each.withColumn("title", F.when(F.col("listing").isNotNull(), F.col("listing.title")).otherwise(F.col("own_title")))
    key = scene_key()
    sets = (named.withColumns(key).dropna(subset=list(key)).groupBy(*key)
            .agg(F.count("*").alias("products"), F.count_if("stored").alias("archived"), F.max("downloaded_at").alias("last"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("locations")))).alias("locations")))
    complete = F.col("archived") == F.col("products")
    return sets.select(*key, "products", "archived", complete.alias("complete"), F.when(complete, F.col("last")).alias("completed_at"), "locations")


def scene_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sets of all listed or recorded products."""
    return scene_sets(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "granule"))


SCENE_SETS_SQL = """
WITH listed AS (SELECT uuid, arg_max(coalesce(title, ''), listed_at) AS title FROM products WHERE uuid IS NOT NULL GROUP BY uuid),
recorded AS (SELECT uuid, max(title) AS title FROM granule WHERE uuid IS NOT NULL GROUP BY uuid),
named AS (SELECT uuid, CASE WHEN l.uuid IS NULL THEN r.title ELSE l.title END AS title FROM listed l FULL JOIN recorded r USING (uuid)),
keyed AS (
  SELECT uuid, nullif(regexp_extract(title, '_T([0-9]{2}[A-Z]{3})_', 1), '') AS tile, split_part(title, '_MSIL1C_', 1) AS satellite,
         CAST(try_strptime(regexp_extract(substr(title, strpos(title, '_MSIL1C_') + 8), '^[0-9]{8}'), '%Y%m%d') AS DATE) AS sensing_day
  FROM named WHERE contains(title, '_MSIL1C_')
), sets AS (SELECT * FROM keyed WHERE tile IS NOT NULL AND sensing_day IS NOT NULL),
stored AS (SELECT * FROM granule WHERE download_status IN ('SUCCESS', 'ARCHIVED'))
SELECT tile, satellite, sensing_day, count(DISTINCT s.uuid) AS products, count(DISTINCT g.uuid) AS archived,
       count(DISTINCT s.uuid) = count(DISTINCT g.uuid) AS complete,
       CASE WHEN count(DISTINCT s.uuid) = count(DISTINCT g.uuid) THEN max(downloaded_at) END AS completed_at,
       coalesce(list_sort(list(DISTINCT s3_location) FILTER (WHERE s3_location IS NOT NULL)), []) AS locations
FROM sets s LEFT JOIN stored g ON g.uuid = s.uuid GROUP BY ALL
"""
