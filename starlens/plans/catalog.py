"""Catalogue ingestion: load delivered product CSV lines and merge them into the product
dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from starlens.publish import add_version, newest_version, publish, publish_table, run_folder
from starlens.session import pin, source_dir
from starlens.sources import read_table
from starlens.sources.catalog import COLUMNS, new_states, parse_lines, product_versions, quarantined, valid_products
from starlens.sources.schemas import PRODUCT_CSV_LINES, PRODUCTS


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(read_table(spark, folder, "product_csv_lines"))


def product_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product rows of every valid delivered line (resent lines included).

    Writes the typed rows as `product_catalog_rows` and the invalid lines with their
    reason as `product_catalog_quarantine`, side by side in one run folder. The line
    parsing is computed once and reused for both outputs.
    """
    out = run_folder(spark, "product_catalog_load")
    parsed = pin(_parsed(spark, folder))
    publish(spark, quarantined(parsed), "product_catalog_quarantine", out)
    return publish(spark, valid_products(parsed), "product_catalog_rows", out)


def _valid_lines_sql() -> str:
    body = "CASE WHEN line_text LIKE '%' || chr(13) THEN left(line_text, length(line_text) - 1) ELSE line_text END"
    f = "string_split(body, ',')"
    return f"""
WITH l AS (SELECT file_name, line_number, {body} AS body FROM product_csv_lines),
     s AS (SELECT file_name, line_number, body, {f} AS f FROM l
           WHERE trim(body) <> '' AND {f}[1] <> 'product_key'),
     v AS (SELECT * FROM s WHERE len(f) = 11
             AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) > 0
             AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL))
             AND (f[9] = '' OR (regexp_full_match(f[9], '[0-9]+(\\.[0-9]{{1,2}})?') AND TRY_CAST(f[9] AS DECIMAL(18,2)) IS NOT NULL))
             AND (f[11] = '' OR (regexp_full_match(f[11], '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                                 AND try_strptime(f[11], '%d-%m-%Y') IS NOT NULL)))
SELECT file_name, line_number, CAST(f[1] AS BIGINT) AS product_key, CAST(nullif(f[2], '') AS BIGINT) AS product_id,
       nullif(f[3], '') AS product_number, nullif(f[4], '') AS product_name, nullif(f[5], '') AS category_id,
       nullif(f[6], '') AS category, nullif(f[7], '') AS subcategory, nullif(f[8], '') AS maintenance,
       CAST(nullif(f[9], '') AS DECIMAL(18,2)) AS cost, nullif(f[10], '') AS product_line,
       CAST(strptime(nullif(f[11], ''), '%d-%m-%Y') AS DATE) AS start_date
FROM v
"""


PRODUCT_CATALOG_LOAD_SQL = _valid_lines_sql()


def _record_states(spark: SparkSession, folder: str) -> DataFrame:
    """Add the current product rows and delivered lines to the states kept for `folder`, publish
    the invalid lines as `product_catalog_quarantine`, and return all states."""
    parsed = pin(_parsed(spark, folder))
    publish_table(spark, quarantined(parsed), "product_catalog_quarantine")
    store = source_dir(spark, "product_states", folder)
    earlier = newest_version(spark, store)
    run = earlier[0] + 1 if earlier else 0
    schema = StructType([StructField("epoch", IntegerType()), *PRODUCT_CSV_LINES.fields[:2], *PRODUCTS.fields])
    stored = spark.read.schema(schema).parquet(earlier[1]) if earlier else spark.createDataFrame([], schema)
    states = stored.unionByName(new_states(stored, read_table(spark, folder, "dim_products"), valid_products(parsed), run))
    return spark.read.schema(schema).parquet(add_version(spark, states, store, run))


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension with all deliveries merged into it, those of earlier runs included."""
    return product_versions(_record_states(spark, folder)).where("is_current").select(*COLUMNS)


def product_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after merging the valid delivered lines, stored as table
    `starlens.dim_products`.

    For each product the line of the greatest file name, then line number, wins, whichever run
    delivered it. A row that has changed in `dim_products` since an earlier run wins over the lines
    of that run. Re-running with the same inputs gives the same table."""
    return publish_table(spark, current_products(spark, folder), "dim_products")


def product_catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state a product has had, with the file and line it came from (NULL for the row of
    `dim_products`), stored as table `starlens.product_catalog_history`. Later deliveries add
    versions; the current ones are the rows of `product_catalog_upsert`."""
    versions = product_versions(_record_states(spark, folder))
    return publish_table(spark, versions.select(
        "product_key", "version_number", "is_current", "file_name", "line_number", *COLUMNS[1:]), "product_catalog_history")


PRODUCT_CATALOG_HISTORY_SQL = f"""
WITH states AS (SELECT CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_number, * FROM dim_products
                UNION ALL ({_valid_lines_sql()})),
     seen AS (SELECT *, row_number() OVER w AS place,
                     lag((product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
                          product_line, start_date)::VARCHAR) OVER w AS before,
                     (product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
                      product_line, start_date)::VARCHAR AS own
              FROM states WINDOW w AS (PARTITION BY product_key ORDER BY file_name NULLS FIRST, line_number))
SELECT product_key, CAST(row_number() OVER (PARTITION BY product_key ORDER BY place) AS INTEGER) AS version_number,
       row_number() OVER (PARTITION BY product_key ORDER BY place DESC) = 1 AS is_current, file_name, line_number, product_id,
       product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line, start_date
FROM seen WHERE before IS DISTINCT FROM own
"""


PRODUCT_CATALOG_UPSERT_SQL = f"""
WITH valid AS ({_valid_lines_sql()}),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY file_name DESC, line_number DESC) AS rn FROM valid),
     w AS (SELECT * EXCLUDE (rn, file_name, line_number) FROM ranked WHERE rn = 1)
SELECT * FROM dim_products WHERE product_key NOT IN (SELECT product_key FROM w)
UNION ALL SELECT * FROM w
"""
