"""Build the list of archives to download from fetched index pages. Downloading is left to the caller."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit, split, upper

from quarterbook.sources.pages import extract_page_links, resolve_url
from quarterbook.sources.tables import read_table
from quarterbook.storage.warehouse import Warehouse

DOWNLOADS_TABLE = "download_list"

log = logging.getLogger(__name__)


def extract_archive_links(
    pages: DataFrame, year: int, quarter: int | None = None, suffix: str = ".zip"
) -> DataFrame:
    """Return the distinct archive links for a year, or one of its quarters, with the storage key for each.

    A link matches if its href ends with `suffix`, its text contains the year, and its second word is
    the quarter, as in "2023 Q4". `file_url` is null if the href is not a valid URL.
    """
    target_quarters = [
        f"Q{number}" for number in ([quarter] if quarter else range(1, 5))
    ]
    second_word = upper(get(split("link_text", r"\p{IsWhite_Space}+"), 1))
    links = extract_page_links(pages).filter(
        col("href").endswith(suffix) & col("link_text").contains(str(year))
    )
    quarter_links = links.withColumn("quarter", second_word).filter(
        col("quarter").isin(target_quarters)
    )
    # Pages are fetched repeatedly, so aggregate first to resolve each distinct link only once.
    link_counts = quarter_links.groupBy("quarter", "url", "href").count()
    resolved_links = link_counts.withColumn(
        "file_url", resolve_url(col("url"), col("href"))
    )
    archives = resolved_links.groupBy("quarter", "file_url").agg(
        F.sum("count").alias("link_count")
    )
    target_key = concat(lit(f"{year}_"), "quarter", lit(suffix)).alias("target_key")
    return archives.select("quarter", "file_url", target_key, "link_count")


def plan_downloads(
    warehouse: Warehouse, pages: DataFrame, year: int, quarter: int | None = None
) -> DataFrame:
    """Write and return the download list, logging a warning if it is empty."""
    warehouse.replace(DOWNLOADS_TABLE, extract_archive_links(pages, year, quarter))
    downloads = warehouse.table(DOWNLOADS_TABLE)
    if downloads.isEmpty():
        log.warning(
            "No archives found for %s%s", year, f" Q{quarter}" if quarter else ""
        )
    return downloads


def select_quarter_archives(
    spark: SparkSession, data_dir: str, year: int = 2023, quarter: int | None = None
) -> DataFrame:
    """List the archives to download for a year."""
    pages = read_table(spark, data_dir, "index_pages")
    return plan_downloads(Warehouse.scratch(spark, "downloads"), pages, year, quarter)
